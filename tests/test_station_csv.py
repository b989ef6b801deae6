"""Reading the station list from a CSV file with a header."""

from __future__ import annotations

from nordvaer.sources.tables import read_station_csv


def test_columns_bind_by_header_and_rows_are_kept(spark, scratch_dir):
    path = f"{scratch_dir}/stations.csv"
    # Made-up points: lon before lat, a repeated row, a blank and a non-number.
    with open(path, "w") as f:
        f.write("lon,lat\n10.75,59.91\n10.75,59.91\n5.32, 60.39\n,63.43\nabc,69.65\n")
    rows = [tuple(r)[1:] for r in read_station_csv(spark, path).collect()]
    assert sorted(rows, key=str) == sorted(
        [(59.91, 10.75), (59.91, 10.75), (60.39, 5.32), (63.43, None), (69.65, None)], key=str)
    ids = [r.point_id for r in read_station_csv(spark, path).collect()]
    assert len(set(ids)) == 5
