"""CSV export reader and the required-column gate."""

import os
import tempfile

import pytest

from tillroll.sources.tables import read_invoice_csv, require_columns




def _write(text):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_reads_typed_rows_in_file_order(spark):
    # export rows made up for the test: quoted commas, null tokens, bad numbers, tab padding
    header = "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country,note\n"
    rows = [
        '536365,85123A,"WHITE HANGING HEART, T-LIGHT",6,12/1/2023 8:26,2.55,17850,United Kingdom,x\n',
        'C536379,D,Discount,-1,12/1/2023 9:41,27.50,NA,United Kingdom,\n',
        '536380,22423,\tcake stand ,two,N/A,abc,14527,NULL,\n',
    ]
    df = read_invoice_csv(spark, _write(header + "".join(rows)))
    got = [tuple(r) for r in df.orderBy("line_no").collect()]
    assert [g[0] for g in got] == [1, 2, 3]
    assert got[0][1:] == ("536365", "85123A", "WHITE HANGING HEART, T-LIGHT", 6, "12/1/2023 8:26", 2.55, 17850,
                          "United Kingdom")
    assert got[1][7] is None  # customer NA
    assert got[2][4] is None and got[2][6] is None  # bad numbers become null, row kept
    assert got[2][5] is None and got[2][3] == "\tcake stand "  # text stays raw
    assert got[2][8] is None


def test_missing_columns_are_named_sorted(spark):
    path = _write("invoice_no,quantity,country\n1,2,UK\n")
    with pytest.raises(ValueError) as err:
        read_invoice_csv(spark, path)
    assert "customer_id, description, invoice_date, stock_code, unit_price" in str(err.value)


def test_gate_on_column_lists():
    require_columns(["a", "b"], ["a"])
    with pytest.raises(ValueError, match="b, c"):
        require_columns(["a"], ["c", "b", "a"])


def test_profile_and_report_round_trip(spark, small_dir):
    from tillroll.operators import quality
    from tillroll.plans.build import write_csv, write_json
    from tillroll.plans.context import context
    from tillroll.sources.tables import read_json_records, read_report_csv

    ctx = context(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="round-trip-")
    profile = quality.dataset_profile(ctx.enriched(), ctx.table("invoice_lines"), ctx.rfm(), 0.25, 12.5)
    write_json(profile, os.path.join(folder, "profile"))
    back = read_json_records(spark, os.path.join(folder, "profile"), profile.schema)
    assert back.collect() == profile.collect()

    report = quality.quality_report(ctx.enriched())
    write_csv(report, os.path.join(folder, "quality"))
    again = read_report_csv(spark, os.path.join(folder, "quality"), report.schema)
    assert sorted(again.collect()) == sorted(report.collect())


def test_csv_export_rounds_numbers_and_keeps_quoted_line_breaks(spark, tmp_path):
    from tillroll.sources.tables import SOURCE_COLUMNS

    path = tmp_path / "export.csv"  # made-up export lines
    path.write_text(",".join(SOURCE_COLUMNS) + "\n" + "\n".join([
        '1,A1,"TWO\nLINES",3,1/2/2023 8:00,1.5,17850.0,France', "2,A2,PLAIN,x,1/2/2023 8:01,2.0,17851,Spain"]) + "\n")
    rows = read_invoice_csv(spark, str(path)).orderBy("line_no").collect()
    assert [(r.line_no, r.description, r.quantity, r.customer_id) for r in rows] == [
        (1, "TWO\nLINES", 3, 17850), (2, "PLAIN", None, 17851)]


def test_splits_of_any_size_give_the_same_records(spark, tmp_path):
    # made-up lines with commas, doubled quotes, line ends, blank lines between records and every text for a missing value
    words = ["", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan", "None"]
    heading = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Note\n"
    texts = ['"RED, ""BIG"" CUP\n\nSET"', "PLAIN", '"LONG ' + "X\n" * 300 + 'END"', '" padded "', '"\r\n"']
    lines = [f"{i},A{i},{texts[i % 5]},{i},1/2/2023 8:00,1.5,{17850 + i}.0,{words[i % 11]},n\n" + "\n" * (i % 7 == 0) for i in range(200)]
    for name, part in (("b", lines[120:]), ("a", lines[:120])):
        (tmp_path / f"{name}.csv").write_bytes((heading + "".join(part)).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", "5k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_invoice_csv(spark, str(tmp_path)).orderBy("line_no").collect()
            assert [(r.line_no, r.invoice_no, r.customer_id, r.country) for r in rows] == [
                (i + 1, str(i), 17850 + i, None) for i in range(200)]
            assert [r.description for r in rows[:5]] == [
                'RED, "BIG" CUP\n\nSET', "PLAIN", "LONG " + "X\n" * 300 + "END", " padded ", "\r\n"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_headings_of_the_export_are_named(spark):
    with pytest.raises(ValueError, match="CustomerID, Description, InvoiceDate"):
        read_invoice_csv(spark, _write("InvoiceNo,StockCode,Quantity,UnitPrice,Country\n1,2,3,4,UK\n"))
