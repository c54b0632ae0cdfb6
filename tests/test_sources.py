import pytest
from pyspark.errors import AnalysisException

from tastemap.operators import cleaning
from tastemap.plans.cleaning_jobs import clean_export_file_job
from tastemap.sources.tables import read_clean_ratings_csv, read_ratings_csv, write_ratings_csv

# Made-up export lines with missing fields, junk, null tokens and a repeat.
DIRTY = """u1,0132,5,100
u1,0132,2,300
u1,B,4,200
u2,B,abc,100
u2,0132,3,oops
,B,4,100
u3,,4,100
u3,B,,100
NA,B,5,100
u3,B,NaN,100
u4,B,7,400
"""


def test_dirty_csv_cleans_to_expected_rows(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(DIRTY)
    raw = read_ratings_csv(spark, str(path))
    assert raw.count() == 11 and raw.columns == ["user_id", "item_id", "rating", "ts"]
    lines = cleaning.coerce_ratings(cleaning.drop_incomplete(cleaning.with_null_tokens(raw)))
    got = sorted(tuple(r) for r in cleaning.dedupe_ratings(lines).collect())
    assert got == [("u1", "0132", 3.5, 300), ("u1", "B", 4.0, 200), ("u2", "0132", 3.0, None), ("u4", "B", 7.0, 400)]


def test_clean_csv_round_trip(spark, tmp_path):
    rows = [("u1", "0132", 3.5, 300), ("u2", "0132", 3.0, None), ("u 3", "b,c", 1.25, 7)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long")
    out = write_ratings_csv(df, str(tmp_path / "csv"))
    header = [p for p in (tmp_path / "csv").glob("part-*.csv") if p.stat().st_size > 0]
    assert header and header[0].read_text().splitlines()[0] == "user_id,item_id,rating,ts"
    back = cleaning.coerce_ratings(read_clean_ratings_csv(spark, out))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_export_file_is_cleaned_from_its_path(spark, tmp_path):
    # Made-up lines: a comma, a doubled quote, a line break and edge blanks inside ids.
    (tmp_path / "a.csv").write_text('"u,1",A,5,100\n"u,1",A,5,100\n"u,1",A,2,90\n u2 ,"b""c",4,\n')
    (tmp_path / "b.csv").write_text('"u\n3",A,1,7\nu4,A,,7\nu4,A,x,7\n')
    got = clean_export_file_job(spark, str(tmp_path), min_user=1, min_item=1, output=str(tmp_path / "_out")).collect()
    assert sorted(tuple(r) for r in got) == [(" u2 ", 'b"c', 4.0, None), ("u\n3", "A", 1.0, 7), ("u,1", "A", 4.0, 100)]
    with pytest.raises(AnalysisException):
        clean_export_file_job(spark, str(tmp_path / "missing"))
