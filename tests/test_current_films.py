"""Merging the change feed into the films table, and previewing it, against a plain merge in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from catalog_rows import raw_frame
from filmscope import jobs
from filmscope.plans import cleaning, updates
from filmscope.sources import versions
from filmscope.sources.catalog import TITLE_UPDATES_SCHEMA, read_film_titles, read_title_updates
from filmscope.sources.film_store import FilmStore

TEXTS = ("original_language", "overview")


def plain_merge(spark, raw, feed):
    """Films lines by id before and after, and the winning message of each changed id."""
    before, texts, winners = defaultdict(list), defaultdict(lambda: ([], [])), {}
    for r in cleaning.clean_feature_films(raw).collect():
        before[r.id].append(tuple(r))
    for r in cleaning.null_missing_tokens(raw).collect():
        for known, name in zip(texts[r.id], TEXTS):
            known += [r[name]] if r[name] is not None else []
    for r in feed.collect():
        if r.id not in winners or (r.changed_at, r.update_id) > (winners[r.id].changed_at, winners[r.id].update_id):
            winners[r.id] = r
    lines = [
        r.asDict() | {name: min(known, key=lambda t: t.encode(), default=None) for name, known in zip(TEXTS, texts[i])}
        for i, r in winners.items()
        if r.change_kind.strip().lower() != "delete"
    ]
    after = {i: rows for i, rows in before.items() if i not in winners}
    for r in cleaning.clean_feature_films(raw_frame(spark, [{"title": None, "release_date": None} | r for r in lines])).collect():
        after[r.id] = [tuple(r)]
    return before, after, winners


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_merge_and_preview_equal_a_plain_merge(spark, folder, request):
    folder = request.getfixturevalue(folder)
    before, after, winners = plain_merge(spark, read_film_titles(spark, folder), read_title_updates(spark, folder))
    found = jobs.current_films(spark, folder)
    expected = sorted(repr(r) for rows in after.values() for r in rows)
    assert sorted(map(repr, map(tuple, found.collect()))) == expected
    assert sorted(map(repr, map(tuple, jobs.current_films(spark, folder).collect()))) == expected

    changes = {}
    for i in winners:
        old, new = before.get(i, []), after.get(i, [])
        differ = [c for n, c in enumerate(found.columns) if any(repr(r[n]) != repr(new[0][n]) for r in old)] if new else None
        if new and not old:
            changes[i] = ("added", 0, None)
        elif old and not new:
            changes[i] = ("deleted" if winners[i].change_kind.strip().lower() == "delete" else "dropped", len(old), None)
        elif new and (len(old) > 1 or differ):
            changes[i] = ("changed", len(old), differ)
    assert {r.id: tuple(r)[1:] for r in jobs.preview_title_updates(spark, folder).collect()} == changes


def message(update, film, kind, day, **values):
    known = {"update_id": update, "id": film, "change_kind": kind, "changed_at": dt.datetime(2025, 1, day), "received_at": dt.datetime(2025, 2, 1)}
    known |= {"title": "new", "release_year": "2000", "runtime": "90", "genres_list": "['A']"} if kind == "upsert" else {}
    return tuple((known | values).get(c) for c in TITLE_UPDATES_SCHEMA.fieldNames())


def test_a_small_feed_rewrites_few_buckets_and_survives_a_merge_cut_short(spark, tmp_dir, monkeypatch):
    films = [{"id": i, "release_year": "1990", "runtime": "80", "genres_list": "['A']", "overview": o} for i in range(500) for o in ("b", "a")]
    store = FilmStore(spark, f"{tmp_dir}/films")
    store.create(raw_frame(spark, films))
    untouched = versions.parts(spark, store.path)
    feed = [message(1, 7, "upsert", 2), message(2, 7, "upsert", 1, title="older"), message(3, 9, "delete", 3), message(4, 9000, "upsert", 1)]
    winners = updates.update_winners(spark.createDataFrame(feed, TITLE_UPDATES_SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(versions, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(winners)
    assert store.films().count() == 1000
    assert len(store.merge(winners)) <= 3
    rows = defaultdict(list)
    for r in store.films().collect():
        rows[r.id].append((r.title, r.overview))
    assert rows[7] == [("new", "a")] and rows[9000] == [("new", None)] and 9 not in rows and sum(map(len, rows.values())) == 998
    assert sum(folder != untouched.get(name, ("",))[0] for name, (folder, _) in versions.parts(spark, store.path).items()) <= 3
    store.merge(updates.update_winners(spark.createDataFrame([], TITLE_UPDATES_SCHEMA)))
    assert store.films().count() == 998


def test_no_films_and_no_feed(spark, tmp_dir):
    store = FilmStore(spark, f"{tmp_dir}/films")
    store.create(raw_frame(spark, [{"id": 1}]).limit(0))
    assert store.films().count() == 0
    store.merge(updates.update_winners(spark.createDataFrame([message(1, 5, "upsert", 1)], TITLE_UPDATES_SCHEMA)))
    assert [r.id for r in store.films().collect()] == [5]


@pytest.fixture
def small_source(spark, tmp_dir):
    """A made-up catalog with repeated, missing and short titles, and a feed for some of them and for a new one."""
    film = {"release_year": "1990", "runtime": "80", "genres_list": "['A']"}
    films = [film | {"id": i % 50, "overview": f"text {i}" if i % 3 else None} for i in range(80)]
    films += [film | {"id": None}, film | {"id": 60, "runtime": "5", "overview": "short"}, film | {"id": 61, "title": None}]
    feed = [message(1, 7, "upsert", 2), message(1, 7, "upsert", 2), message(2, 7, "delete", 1), message(3, 9, "delete", 3), message(4, 60, "upsert", 1)]
    feed += [message(5, 900, "upsert", 1), message(6, 8, "upsert", 1, runtime=None), message(7, None, "upsert", 1)]
    raw_frame(spark, films).write.parquet(f"{tmp_dir}/film_titles.parquet")
    spark.createDataFrame(feed, TITLE_UPDATES_SCHEMA).write.parquet(f"{tmp_dir}/title_updates.parquet")
    return tmp_dir


def merged_films(spark, source):
    winners, raw = updates.update_winners(read_title_updates(spark, source)), read_film_titles(spark, source)
    return sorted(map(repr, updates.films_after_updates(cleaning.clean_feature_films(raw), winners, updates.catalog_texts(raw)).collect()))
