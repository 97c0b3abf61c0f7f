"""File round trips for the readers (file contents invented for the tests)."""

import gzip
import json
import os
from datetime import date

from pyspark.sql import functions as F

from builders import RUN_AT, page, pages_df, record
from cinelake.plans.titles import load_title_files
from cinelake.plans.store import load_or_empty, with_row_count, write_table
from cinelake.sources import feed, paged_feed, title_dump

HEADER = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
LINES = [
    "tt01\tmovie\tAlder\tAlder\t0\t2024\t\\N\t90\tDrama,Comedy\n",
    "tt02\tmovie\t\"Gum's\" Tale\t\"Gum's\" Tale\t0\t2024\t\\N\t\\N\tComedy\n",
    "tt03\tmovie\tNA\tNA\t0\t\\N\t\\N\t80\t\\N\n",
    "tt04\tshort\tNone \tNone\t1\t2024\t\\N\t5\t\n",
]


def test_title_dump_gzip_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "titles-20240601-s000.tsv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(LINES))
    raw = title_dump.read_dump_files(spark, path, "2024-06-01")
    rows = sorted(raw.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [2, 3, 4, 5]
    assert rows[1].primaryTitle == '"Gum\'s" Tale' and rows[2].primaryTitle == "NA"
    assert rows[3].primaryTitle == "None " and rows[3].genres == ""
    assert rows[2].startYear == "\\N"
    lines = {r.tconst: r for r in title_dump.dump_lines(raw).collect()}
    assert lines["tt03"].startYear is None and lines["tt03"].genres is None
    assert rows[0].dump_date == date(2024, 6, 1) and rows[0].source_file.endswith(".tsv.gz")


def test_titles_load_from_files_with_other_column_orders(spark, scratch_dir):
    # Made-up dumps: the later one restates tt01 and orders its columns backwards.
    def write(date, name, lines, names=HEADER.split()):
        os.makedirs(f"{scratch_dir}/dump_date={date}", exist_ok=True)
        with gzip.open(f"{scratch_dir}/dump_date={date}/{name}", "wt", encoding="utf-8", newline="") as fh:
            fh.writelines("\t".join(line[HEADER.split().index(n)] for n in names) + "\n" for line in [HEADER.split(), *lines])

    def line(tconst, title, genres, year="2026"):
        return [tconst, "movie", title, title, "0", year, "\\N", "90", genres]

    write("2026-01-01", "a.tsv.gz", [line("tt01", "Oak", "Drama"), line("tt02", "NA", ""), line("tt02", "Later line", "Drama")])
    write("2026-01-01", "b.tsv.gz", [line("tt01", "Second file", "Drama"), line("tt03", '"Q" \\ ', "\\N"), line("tt04", '"Q" \\ ', "War")])
    write("2026-02-01", "c.tsv.gz", [line("tt05", "Old", "War", "2025"), line("tt01", " Oak II", "War")], HEADER.split()[::-1])
    found = {tuple(r)[0]: tuple(r)[2:] for r in load_title_files(spark, scratch_dir).collect()}
    assert found == {
        "tt01": (" Oak II", 2026, "War", "c.tsv.gz", 3), "tt02": ("NA", 2026, "", "a.tsv.gz", 3), "tt04": ('"Q" \\ ', 2026, "War", "b.tsv.gz", 4),
    }


def test_feed_pages_json_round_trip(spark, scratch_dir):
    page = {"page_id": 1, "pull_id": 7, "run_at": "2024-12-08T00:00:05", "window_start": "2024-12-01",
            "window_end": "2024-12-08", "fetched_at": "2024-12-08T00:01:00", "page": 1, "total_pages": 1,
            "total_results": 1, "status": 200,
            "results": [{"id": 3, "title": "Oak", "release_date": "2024-12-05", "original_language": "en",
                         "popularity": 1.5, "vote_average": 2.0, "vote_count": 4, "genre_ids": [18, 999]}]}
    path = os.path.join(scratch_dir, "pages.json")
    with open(path, "w") as fh:
        fh.write(json.dumps(page) + "\n" + json.dumps(page) + "\n")
    pages = feed.read_pages_json(spark, path)
    recs = feed.page_records(feed.distinct_pages(pages)).collect()
    assert len(recs) == 1 and recs[0].movie_id == 3 and recs[0].genre_ids == [18, 999] and recs[0].pos == 1


def test_fetched_pages_keep_not_a_number(spark, scratch_dir):
    # Invented records: one metric is NaN, one a whole number.
    results = [record(1, "Oak", "2024-12-05", "en", float("nan"), 5.0, 3, [18]), record(2, "Elm", "2024-12-06", "en", 7.0, None, 1, [])]
    landed = pages_df(spark, [page(1, 1, RUN_AT, 1, 1, results)])
    landed.select("page", "total_pages", "total_results", "results").write.partitionBy("page").json(f"{scratch_dir}/endpoint")
    paged_feed.register(spark)
    fetched = spark.read.format("paged_feed").options(
        endpoint=f"{scratch_dir}/endpoint", window_start="2024-12-01", window_end="2024-12-08", pull_id="1").load()
    assert str(fetched.first().results) == str(landed.first().results)


def test_load_or_empty_and_row_count(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    empty = load_or_empty(spark, path, "a long")
    assert empty.count() == 0 and empty.columns == ["a"]
    write_table(spark.range(5).withColumnRenamed("id", "a"), path)
    df, obs = with_row_count(load_or_empty(spark, path, "a long").filter(F.col("a") > 1), "kept")
    assert df.count() == 3 and obs.get["rows"] == 3


def test_unused_record_fields_are_not_read(spark, data_dir):
    pages = feed.read_pages_table(spark, f"{data_dir}/sf0.001/feed_pages.parquet")
    records = feed.page_records(feed.distinct_pages(feed.with_used_fields(pages)))
    scan = records._jdf.queryExecution().optimizedPlan().toString()
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "release_date" in scan and "overview:" not in plan and "poster_path:" not in plan
    whole = feed.page_records(feed.distinct_pages(pages))
    assert records.exceptAll(whole).isEmpty() and whole.exceptAll(records).isEmpty()
