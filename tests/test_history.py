"""Title versions, monthly ratings, past reputation, genre pairs and shared ids against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from catalog_rows import raw_frame
from compare import assert_same_rows
from filmscope import jobs
from filmscope.plans import cleaning, genres, history, inputs, past_reputation
from filmscope.sources.catalog import RATING_SNAPSHOTS_SCHEMA, TITLE_UPDATES_SCHEMA


def moment(day, hour=0):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)


def test_title_versions_of_a_title_that_changes_all_the_time(spark):
    """Made-up messages: title 1 has most of them, several at one moment, some delivered twice and out of order."""
    rows = [(u, 1 if u % 5 else u, "delete" if u % 7 == 0 else " UPSERT", moment(u * 7 % 40), moment(99), f"t{u}") for u in range(300)]
    columns = TITLE_UPDATES_SCHEMA.fieldNames()
    full = [tuple(dict(zip(columns, r)).get(c) for c in columns) for r in rows + rows[::9]]
    found = history.title_history(spark.createDataFrame(full, TITLE_UPDATES_SCHEMA).repartition(5)).collect()
    expected = []
    for i in {r[1] for r in rows}:
        own = sorted((r for r in rows if r[1] == i), key=lambda r: (r[3], r[0]))
        for n, r in enumerate(own):
            until = own[n + 1][3] if n + 1 < len(own) else None
            gone = r[2] == "delete"
            expected.append((i, n + 1, r[0], r[3], until, until is None, gone, None if gone else r[5]))
    assert_same_rows([tuple(r)[:8] for r in found], expected)


def test_history_ends_with_the_winning_change(spark, odd_dir):
    current = jobs.title_history(spark, odd_dir).where("is_current").select("id", "update_id", "is_deleted", "title")
    winners = jobs.apply_title_updates(spark, odd_dir).select("id", "applied_update_id", "is_deleted", "title")
    assert_same_rows(current.collect(), winners.collect())


def test_months_carry_the_last_capture_on(spark):
    rows = [(1, 10, moment(0), " 7.5 "), (2, 10, moment(3), "Not Rated"), (2, 10, moment(3), "Not Rated"), (3, 10, moment(95), "8"), (4, 20, moment(60), None)]
    snapshots = spark.createDataFrame([(*r, 6.0, None, float(r[0])) for r in rows], RATING_SNAPSHOTS_SCHEMA)
    found = [(r.id, r.month.month, r.IMDB_Rating, r.vote_count, r.n_captures) for r in history.monthly_title_ratings(snapshots).collect()]
    assert sorted(found, key=str) == sorted(
        [(10, 1, None, 2.0, 2), (10, 2, None, 2.0, 0), (10, 3, None, 2.0, 0), (10, 4, 8.0, 3.0, 1), (20, 3, None, 4.0, 1), (20, 4, None, 4.0, 0)], key=str
    )
    assert history.monthly_title_ratings(snapshots.limit(0)).count() == 0


def test_last_month_equals_the_latest_rating(spark, odd_dir):
    months = jobs.monthly_title_ratings(spark, odd_dir).collect()
    last, captures = {}, Counter()
    for r in sorted(months, key=lambda r: (r.id, r.month)):
        last[r.id] = r
        captures[r.id] += r.n_captures
    latest = jobs.latest_rating_per_title(spark, odd_dir).collect()
    columns = ("id", "captured_at", "IMDB_Rating", "AverageRating", "vote_average", "vote_count")
    assert_same_rows([(*[last[r.id][c] for c in columns], captures[r.id]) for r in latest], [(*[r[c] for c in columns], r.n_captures) for r in latest])
    assert len(last) == len(latest)


def plain_past_scores(lines):
    for r in lines:
        earlier = [x for x in lines if r["day"] and x["day"] and x["day"] < r["day"]]
        everyone = [x["vote_average"] for x in earlier if x["vote_average"] is not None]
        for role in ("Director", "Star1", "Writer"):
            name = r[role]
            same = [x for x in earlier if name is not None and x[role] == name]
            votes = [x["vote_average"] for x in same if x["vote_average"] is not None] or everyone
            yield r["id"], role, name, len(same), sum(votes) / len(votes) if votes else None


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_past_scores_equal_a_plain_count(spark, folder, request):
    rated = inputs.rated(jobs.films(spark, request.getfixturevalue(folder)))

    def day(text):
        try:
            return dt.date.fromisoformat(text) if text and len(text) == 10 else None
        except ValueError:
            return None

    lines = [r.asDict() | {"day": day(r.release_date)} for r in rated.where("id % 3 = 0").collect()]
    found = past_reputation.past_reputation_scores(rated.where("id % 3 = 0"))
    assert_same_rows(found.collect(), list(plain_past_scores(lines)))


def test_pairs_of_genres_and_their_lift(spark):
    lists = ["['B', 'A', 'A']", "['A', 'B', 'Unknown']", "['A']", "['C', 'B', 'a']", "['Unknown']", "[]", "broken"]
    rows = [{"id": i, "release_year": "1994.0", "runtime": "5", "genres_list": tags} for i, tags in enumerate(lists)]
    rows.append({"id": 9, "release_year": "2001", "genres_list": "['A', 'B']"})
    found = {tuple(r)[:3]: tuple(r)[3:] for r in genres.genre_pairs_by_decade(raw_frame(spark, rows)).collect()}
    # Four lines of the nineties have a known tag: A is on three of them, B on three, C and a on one.
    assert found[(1990, "A", "B")] == (2, 50.0, pytest.approx(2 * 4 / 9))
    assert found[(1990, "B", "C")] == found[(1990, "B", "a")] == (1, 25.0, pytest.approx(4 / 3))
    assert found[(1990, "C", "a")] == (1, 25.0, pytest.approx(4.0))
    assert found[(2000, "A", "B")] == (1, 100.0, 1.0) and len(found) == 5


def test_films_under_several_ids(spark):
    known = {"release_year": "1999.0", "Director": "D"}
    titles = {1: " The  Film", 2: "the\tfilm\n", 3: "The Film!", 4: "THE FILM", 5: "NA", 6: " ", 7: " "}
    rows = [{"id": i, "title": t} | known for i, t in titles.items()]
    rows += [rows[0], {"id": 8, "title": "the film"} | known | {"Director": "d"}, {"id": 9, "title": "the film", "release_year": "1999"}]
    found = [tuple(r) for r in cleaning.same_film_ids(raw_frame(spark, rows)).collect()]
    assert sorted(found) == [("the film", 1999.0, "D", i, 1, 3) for i in (1, 2, 4)]


def test_hot_names_stay_right(spark):
    """One made-up director is on most lines."""
    people = defaultdict(lambda: "Everyone", {0: None, 1: "Rare"})
    rows = [
        {"id": i, "release_date": f"{1950 + i % 60}-01-01", "release_year": "1990", "runtime": "90", "genres_list": "['A']", "IMDB_Rating": "7", "vote_average": float(i % 9), "Director": people[i % 20]}
        for i in range(400)
    ]
    rated = inputs.rated(cleaning.clean_feature_films(raw_frame(spark, rows)))
    lines = [r.asDict() | {"day": dt.date.fromisoformat(r.release_date)} for r in rated.collect()]
    assert_same_rows(past_reputation.past_reputation_scores(rated).collect(), list(plain_past_scores(lines)))
