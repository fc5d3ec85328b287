"""Landing-file verdicts on small, hand-made files."""

from datetime import datetime

from cartlake.contracts import DATASETS
from cartlake.operators import landing, storage

FILES = "path string, modification_time timestamp, length bigint, content binary"
LEDGER = "file_hash string, original_path string, recorded_at timestamp"
TX_HEADER = ("transaction_id,customer_id,product_id,quantity,price,total_amount,"
             "transaction_date,status")


def files(spark, items):
    rows = [(p, datetime(2025, 1, 1, 0, i), len(c), bytearray(c)) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, FILES)


def test_a_file_belongs_to_the_dataset_whose_folder_holds_it(spark):
    expected = {
        "lake/landing/north/reviews/2024/week 7.csv": "reviews",
        "lake/reviews/from/products/list.json": "products",     # both folders: products is declared first
        "lake/clickstream/transactions.csv": "clickstream",     # a file name is no folder
        "reviews/top.csv": None,                                # nothing in front of the folder
        "lake/old-reviews/a.csv": None,
        "lake/Reviews/a.csv": None,
        "": None,
    }
    routed = landing.route_files(files(spark, [(path, b"") for path in expected]))
    assert {r.path: r.dataset for r in routed.collect()} == expected


def test_only_the_declared_format_of_a_dataset_passes(spark):
    endings = [".csv", ".json", ".jsonl", ".csv.gz", ".Json", "", "."]
    paths = {f"lake/{name}/v1.2/part{end}": end == f".{contract.raw_format}"
             for name, contract in DATASETS.items() for end in endings}
    checked = landing.check_file_format(files(spark, [(path, b"") for path in [*paths, "lake/other/part.csv"]]))
    assert {r.path: r.format_ok for r in checked.collect()} == paths


def test_csv_headers_in_any_order_with_quoted_newlines(spark):
    reordered = ",".join(reversed(TX_HEADER.split(",")))
    body = 'completed,2025-01-15 10:00:00,10.00,10.00,1,p,c,"t,1"\r\n\r\n' \
           'completed,2025-01-15 10:00:00,10.00,10.00,1,p,c,"line\nbreak ""q"""\r\n'
    df = files(spark, [("raw/transactions/a.csv", (reordered + "\r\n" + body).encode()),
                       ("raw/transactions/b.csv", b"transaction_id,status\n1,x\n"),
                       ("raw/transactions/c.csv", b"")])
    out = {r.path: r for r in landing.check_csv_headers(df).collect()}
    assert out["raw/transactions/a.csv"].header_ok and out["raw/transactions/a.csv"].row_count == 2
    assert out["raw/transactions/b.csv"].missing == sorted(
        set(TX_HEADER.split(",")) - {"transaction_id", "status"})
    assert not out["raw/transactions/c.csv"].header_ok
    assert out["raw/transactions/c.csv"].row_count == 0


def test_json_fields_null_missing_and_sample_limit(spark):
    good = '{"product_id":"p","name":null,"category":"c","brand":"b","price":1,"stock":1}'
    missing = '{"product_id":"p","category":"c","brand":"b","price":1,"stock":1}'
    late_bad = "\n".join([good] * 100 + [missing])
    df = files(spark, [("raw/products/a.json", good.encode()),
                       ("raw/products/b.json", (good + "\n" + missing).encode()),
                       ("raw/products/c.json", late_bad.encode()),
                       ("raw/products/d.json", b"{'product_id': 1}"),
                       ("raw/products/e.json", b"")])
    out = {r.path: r for r in landing.check_json_fields(df).collect()}
    assert out["raw/products/a.json"].fields_ok
    assert out["raw/products/b.json"].first_bad_line == 2
    assert out["raw/products/c.json"].fields_ok and out["raw/products/c.json"].row_count == 101
    assert not out["raw/products/d.json"].fields_ok
    assert out["raw/products/e.json"].fields_ok and out["raw/products/e.json"].row_count == 0


def test_duplicates_against_ledger_and_within_batch(spark):
    import hashlib
    df = files(spark, [("raw/transactions/first.csv", b"same"),
                       ("raw/transactions/second.csv", b"same"),
                       ("raw/transactions/old.csv", b"seen")])
    ledger = spark.createDataFrame(
        [(hashlib.md5(b"seen").hexdigest(), "raw/transactions/original.csv", datetime(2024, 1, 1))],
        LEDGER)
    out = {r.path: r.duplicate_of for r in landing.find_duplicate_files(df, ledger).collect()}
    assert out == {"raw/transactions/first.csv": None,
                   "raw/transactions/second.csv": "raw/transactions/first.csv",
                   "raw/transactions/old.csv": "raw/transactions/original.csv"}


def test_verdicts_stop_early_or_accumulate(spark):
    df = files(spark, [("raw/unknown/x.csv", b"a"),
                       ("raw/transactions/bad.json", b"{}"),
                       ("raw/transactions/latin.csv", b"\xff\xfe"),
                       ("raw/transactions/empty.csv", b""),
                       ("raw/transactions/ok.csv", (TX_HEADER + "\n1,2,3,4,5,6,7,8\n").encode())])
    ledger = spark.createDataFrame([], LEDGER)
    out = {r.path: r for r in landing.validate_files(df, ledger).collect()}
    for p in ("raw/unknown/x.csv", "raw/transactions/bad.json", "raw/transactions/latin.csv"):
        assert not out[p].valid and len(out[p].errors) == 1 and out[p].file_hash is None
    assert not out["raw/transactions/empty.csv"].valid
    # Empty files share one hash, so the empty JSON file is checked in a batch of its own.
    alone = landing.validate_files(files(spark, [("raw/products/empty.json", b"")]), ledger).first()
    assert alone.valid and alone.row_count == 0
    assert out["raw/transactions/ok.csv"].valid and out["raw/transactions/ok.csv"].row_count == 1


def test_retention_actions(spark):
    listing = spark.createDataFrame(
        [("raw/a", datetime(2024, 3, 1), 1), ("raw/b", datetime(2025, 2, 1), 1),
         ("processed/c", datetime(2024, 1, 1), 1), ("query-results/d", datetime(2025, 3, 20), 1),
         ("Raw/e", datetime(2020, 1, 1), 1), ("curated/f", datetime(2025, 4, 2), 1)],
        "path string, modification_time timestamp, length bigint")
    out = {r.path: (r.age_days, r.action) for r in
           storage.retention_plan(listing, "2025-04-01 00:00:00").collect()}
    assert out["raw/a"][1] == "expire" and out["raw/b"][1] == "infrequent"
    assert out["processed/c"][1] == "archive" and out["query-results/d"][1] == "expire"
    assert out["Raw/e"][1] == "keep" and out["curated/f"] == (-1, "keep")
