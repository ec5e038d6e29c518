"""filmscope: film-catalog analytics on Spark DataFrames.

Cleans messy catalog deliveries, expands genre tags, computes volume, runtime,
genre, finance and rating reports, keeps catalogs and ratings current from
change feeds and streams, and trains a boosted-tree rating model.
"""
