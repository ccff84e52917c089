"""Reading CSV uploads and real storage listings from files."""

import datetime as dt
import hashlib
import os
import tempfile

import pandas as pd

from wxlayers.operators import listings


def test_listing_of_stored_files_feeds_fingerprint(spark):
    d = tempfile.mkdtemp(prefix="layers-")
    os.makedirs(os.path.join(d, "bronze", "batch_id=1"))
    os.makedirs(os.path.join(d, "silver"))
    for rel, body in (("bronze/batch_id=1/a.parquet", b"abc"), ("silver/b.parquet", b"abc"), ("silver/c.parquet", b"xy")):
        with open(os.path.join(d, rel), "wb") as f:
            f.write(body)
    listing = listings.listing_of(spark, d, snapshot_at=dt.datetime(2026, 1, 1))
    got = {r.path: (r.size_bytes, r.md5) for r in listing.collect()}
    assert got["silver/c.parquet"] == (2, hashlib.md5(b"xy").hexdigest())
    fp = {r.layer: r for r in listings.fingerprint(listing).collect()}
    text = "".join(f"{p}\t{hashlib.md5(b).hexdigest()}\n" for p, b in (("silver/b.parquet", b"abc"), ("silver/c.parquet", b"xy")))
    assert fp["silver"].files == 2 and fp["silver"].total_bytes == 5
    assert fp["silver"].digest == hashlib.md5(text.encode()).hexdigest()
    dup = listings.duplicate_content(listing).collect()
    assert [r.path_list for r in dup] == [["bronze/batch_id=1/a.parquet", "silver/b.parquet"]]


def test_changes_between_two_real_listings(spark):
    d = tempfile.mkdtemp(prefix="layers-")
    os.makedirs(os.path.join(d, "bronze"))
    os.makedirs(os.path.join(d, "silver"))
    # Made-up layer files for the test.
    for rel, body in (("bronze/a.parquet", b"1"), ("bronze/b.parquet", b"2"), ("silver/s.parquet", b"3")):
        with open(os.path.join(d, rel), "wb") as f:
            f.write(body)
    first = listings.listing_of(spark, d, snapshot_at=dt.datetime(2026, 1, 1)).toPandas()
    with open(os.path.join(d, "bronze/b.parquet"), "wb") as f:
        f.write(b"22")
    with open(os.path.join(d, "bronze/c.parquet"), "wb") as f:
        f.write(b"4")
    os.remove(os.path.join(d, "bronze/a.parquet"))
    second = listings.listing_of(spark, d, snapshot_at=dt.datetime(2026, 1, 2)).toPandas()
    both = spark.createDataFrame(pd.concat([first, second]))
    changes = {r.path: r.status for r in listings.changed_files(both, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)).collect()}
    assert changes == {
        "bronze/a.parquet": "removed",
        "bronze/b.parquet": "modified",
        "bronze/c.parquet": "added",
        "silver/s.parquet": "unchanged",
    }
    decision = {r.stage: r.rebuild for r in listings.rebuild_decision(listings.changed_files(both, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))).collect()}
    assert decision == {"silver": True, "gold": True}
