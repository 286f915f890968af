"""Sources: the CSV ledger importer and the fetch-window row selection."""

from pyspark.sql import functions as F

from bookroute import jobs
from bookroute.sources.ledger import import_ledger_csv


def test_csv_ledger_import(spark, tmp_path):
    # Made-up old stores: a padded header, a padded key, a blank key and the key 'NA'.
    for month, lines in {"May-2025": ["B09 ", "", "NA", "B09"], "Apr-2025": ["B10"]}.items():
        d = tmp_path / month
        d.mkdir()
        (d / "processed.csv").write_text(" BookingNo \n" + "\n".join(lines) + "\n")
    got = {(str(r.period), r.BookingNo, r.run_id) for r in import_ledger_csv(spark, str(tmp_path)).collect()}
    assert got == {("2025-05-01", "B09", 0), ("2025-05-01", "NA", 0), ("2025-04-01", "B10", 0)}


def test_window_rows_lie_in_their_windows(spark, sf001):
    rows = jobs.select_window_rows(spark, sf001)
    bad = rows.where((F.col("trip_date") < F.col("window")) | (F.col("trip_date") > F.last_day("window")))
    assert bad.count() == 0
    assert rows.count() > 0
