"""Incremental loading of landing files whose names and headers vary. All rows are made up
for these tests."""

from cartlake.sources import files
from cartlake.streaming.jobs import RAW_COLUMNS, ingest_incremental

ROW = {"transaction_id": "txn_{n}", "customer_id": "cust_{n}", "product_id": "prod_1", "quantity": "2",
       "price": "3.00", "total_amount": "6.00", "transaction_date": "2025-02-15 10:00:00", "status": "completed"}


def _land(folder, name, number, columns):
    folder.mkdir(parents=True, exist_ok=True)
    cells = [ROW.get(c, "web").format(n=number) for c in columns]
    (folder / name).write_text(",".join(columns) + "\n" + ",".join(cells) + "\n")


def test_files_load_by_header_name_whatever_they_are_called(spark, tmp_path):
    day = tmp_path / "landing" / "raw" / "transactions" / "date=2025-02-15"
    swapped = [RAW_COLUMNS[1], RAW_COLUMNS[0], *RAW_COLUMNS[2:]]
    _land(day, "plain.csv", 1, RAW_COLUMNS)
    _land(day, "two words+100% [a].csv", 2, swapped)
    _land(day, "wider.csv", 3, ["channel", *RAW_COLUMNS])
    _land(day, "narrow.csv", 4, RAW_COLUMNS[2:])  # lacks required columns: not loaded

    table = ingest_incremental(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "state"))
    got = {(r["transaction_id"], r["customer_id"], r["quantity"]) for r in table.collect()}
    assert got == {(f"txn_{n}", f"cust_{n}", 2) for n in (1, 2, 3)}


def test_reading_no_files_gives_no_rows(spark):
    empty = files.read_csv_text(spark, [], ["a"])
    assert empty.columns == ["a", "source_file"] and empty.isEmpty()
