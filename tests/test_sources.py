"""Raw readers and writers on small files written by the test."""

import os
import tempfile

from cartlake.contracts import PRODUCTS, REVIEWS, TRANSACTIONS
from cartlake.operators import storage
from cartlake.sources import files

HEADER = "transaction_id,customer_id,product_id,quantity,price,total_amount,transaction_date,status"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_files_with_reordered_columns_are_read_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = HEADER.split(",")
    _write(folder, "a.csv", HEADER + '\r\nt1,c1,p1,1,2.00,2.00,2025-01-01 00:00:00,"done, ""ok"""\r\n')
    rev = list(reversed(cols))
    _write(folder, "b.csv", ",".join(rev) + "\nclosed,2025-01-02 00:00:00,3.00,3.00,1,p2,c2,t2\n")
    df = files.read_csv(spark, folder, TRANSACTIONS)
    rows = {r.transaction_id: r for r in df.collect()}
    assert rows["t1"].status == 'done, "ok"' and rows["t1"].customer_id == "c1"
    assert rows["t2"].status == "closed" and rows["t2"].price == "3.00"
    assert rows["t2"].source_file.endswith("b.csv")


def test_jsonl_keeps_malformed_lines_apart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "p.json", '{"product_id":"p1","name":"A","price":1.5,"stock":3}\n\n'
                             "{'product_id': 'bad'}\n")
    good, bad = files.read_jsonl_split(spark, os.path.join(folder, "p.json"), PRODUCTS,
                                       os.path.join(folder, "parsed"))
    assert [r.product_id for r in good.collect()] == ["p1"]
    assert bad.count() == 1


def test_export_round_trips_and_listing_keeps_empty_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "empty.csv", "")
    _write(folder, "one.csv", "x\n")
    listing = storage.list_files(spark, folder)
    assert sorted(r.path for r in listing.collect()) == ["empty.csv", "one.csv"]
    out = os.path.join(folder, "export")
    df = spark.createDataFrame([("a,b", 'q"x', None), ("line\nbreak", "", "z")],
                               "c1 string, c2 string, c3 string")
    files.write_csv(df, out)
    back = spark.read.options(**files.CSV_READBACK_OPTIONS).schema(df.schema).csv(out)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_reviews_csv_with_multiline_text_is_typed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up review rows for the test.
    _write(folder, "r.csv",
           "review_id,product_id,customer_id,rating,review_text,review_date,"
           "verified_purchase,helpful_votes\n"
           'r1,p1,c1,5,"  Great, ""really""\nsecond line ",2025-03-01,true,3\n'
           "r2,p2,c2,x,,2025-03-02,,-1\n")
    rows = {r.review_id: r for r in files.read_csv_typed(spark, folder, REVIEWS).collect()}
    assert rows["r1"].review_text == '  Great, "really"\nsecond line '
    assert rows["r1"].rating == 5 and str(rows["r1"].review_date) == "2025-03-01"
    assert rows["r2"].rating is None and rows["r2"].helpful_votes == -1
