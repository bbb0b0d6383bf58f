"""Test source readers on edge-case files. All data, including malformed input, is synthetic."""

import gzip
import json
import os
import zlib
from datetime import date

import pytest

from marketheat import Inputs, paths
from marketheat.errors import MarketHeatError, MissingColumnsError, MissingTableError
from marketheat.sources import layouts
from marketheat.sources.census import ZIP_FIELD, demographics
from marketheat.sources.feed_files import audit_headers, read_feed_files, read_headers
from marketheat.sources.fetch_state import parse_latest_versions
from marketheat.sources.inputs import LandedInputs
from marketheat.sources.landing import feed_folder, land_files, require_landed
from marketheat.sources.macro import macro_series
from marketheat.sources.panels import ZipFeed
from marketheat.sources.price_index import price_index, parse_state_index
from marketheat.sources.scans import coalesce_small_files
from marketheat.sources.spreading import RECORDS_PER_BLOCK
from tests.support import collect_by_key, input_frame, make_listing, sorted_tuples

CURRENT_HEADER = "postal_code,zip_name,median_listing_price"
HISTORY_HEADER = ",".join(layouts.ZIP_HISTORY.required)


def make_audited_files(spark, contents: dict[str, str], feed: str = "zip_current"):
    records = [
        dict(source_name=name, feed=feed, file_text=text)
        for name, text in contents.items()
    ]
    return audit_headers(input_frame(spark, "source_files", records))


def test_header_audit_reports_missing_columns(spark):
    contents = {
        "reordered": 'extra,"median_listing_price",zip_name,postal_code\r\n1,2,3,4',
        "other case": "Postal_Code, zip_name,median_listing_price",
        "late header": f"\n{CURRENT_HEADER}",
        "empty": "",
    }
    assert collect_by_key(
        make_audited_files(spark, contents), "source_name", "missing_columns"
    ) == {
        "reordered": "",
        "other case": "postal_code,zip_name",
        "late header": "median_listing_price,postal_code,zip_name",
        "empty": "median_listing_price,postal_code,zip_name",
    }
    assert (
        make_audited_files(spark, {"unknown feed": ""}, feed="rents").first().is_valid
    )


def test_land_files_preserves_bytes_and_sanitizes_file_names(spark, tmp_path):
    names = ["../../up", "_hidden", "Peñé/1", "peñé/1", "x" * 500, ""]
    contents = {
        name: f"{CURRENT_HEADER}\r\n{index},é,1" for index, name in enumerate(names)
    }
    folder = tmp_path / "with space"
    manifest_df = land_files(
        make_audited_files(spark, contents | {"invalid": "<html>"}), str(folder)
    )
    source_by_file = collect_by_key(
        manifest_df.filter("is_valid"), "file_name", "source_name"
    )
    landed_bytes = {
        path.name: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert landed_bytes == {
        file: contents[source].encode() for file, source in source_by_file.items()
    }

    layout = layouts.ZIP_CURRENT
    records_df = read_feed_files(
        spark, feed_folder(str(folder), layout), layout, manifest_df
    )
    assert collect_by_key(records_df, "postal_code", "source_name") == dict(
        zip("012345", names)
    )


def test_land_files_isolates_write_failures(spark, tmp_path):
    (tmp_path / "other").write_text("a file where a folder should be")
    files_df = make_audited_files(spark, {"fine": CURRENT_HEADER}).union(
        make_audited_files(spark, {"stuck": ""}, "x")
    )
    manifest_df = land_files(files_df, str(tmp_path))
    errors = collect_by_key(manifest_df, "source_name", "landing_error")
    assert errors["fine"] is None
    assert errors["stuck"]
    with pytest.raises(MarketHeatError, match="stuck"):
        require_landed(manifest_df)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    plain_lines = [
        CURRENT_HEADER,
        '1,"o\'town ""flats"", el",5,surplus',
        "",
        "2",
        "  ",
        CURRENT_HEADER,
    ]
    (tmp_path / "plain.csv").write_text(
        "\n".join([*plain_lines, '3,"",', "4,a\rb\\,#"]), newline=""
    )
    reordered_csv = 'median_listing_price,x,postal_code,postal_code,"zip_name"\r\n7,,5,6,"a, b"\r\n\r\n'
    (tmp_path / "twisted.csv").write_text(reordered_csv, newline="")
    (tmp_path / "refused.csv").write_text("postal_code\n8\n")
    (tmp_path / "empty.csv").write_text("")
    assert sorted_tuples(
        read_feed_files(spark, str(tmp_path), layouts.ZIP_CURRENT)
    ) == [
        ("plain.csv", "  ", None, None),
        ("plain.csv", "1", 'o\'town "flats", el', "5"),
        ("plain.csv", "2", None, None),
        ("plain.csv", "3", None, None),
        ("plain.csv", "4", "a\rb\\", "#"),
        ("plain.csv", "postal_code", "zip_name", "median_listing_price"),
        ("twisted.csv", "5", "a, b", "7"),
    ]


def test_only_header_is_dropped_regardless_of_input_splits(
    spark, tmp_path, session_settings
):
    lines = [f"#{index},town,{index}" for index in range(3000)]
    for name, file_lines in {"small": lines[:500], "large": lines[500:]}.items():
        (tmp_path / f"{name}.csv").write_text(
            "\r\n".join([CURRENT_HEADER, *file_lines]), newline=""
        )
    session_settings({"spark.sql.files.maxPartitionBytes": "9000"})
    records_df = read_feed_files(spark, str(tmp_path), layouts.ZIP_CURRENT)
    # The headers have already been read; scan the records with a different split size.
    session_settings({"spark.sql.files.maxPartitionBytes": "4096"})
    assert records_df.rdd.getNumPartitions() > 5
    assert sorted(
        int(row.median_listing_price) for row in records_df.collect()
    ) == list(range(3000))


def test_reader_keeps_schema_without_files_and_raises_if_all_are_invalid(
    spark, tmp_path
):
    empty_df = read_feed_files(spark, str(tmp_path / "absent"), layouts.ZIP_CURRENT)
    assert empty_df.columns == ["source_name", *layouts.ZIP_CURRENT.required]
    (tmp_path / "bad.csv").write_text("postal_code,median_listing_price\n1,2\n")
    with pytest.raises(MissingColumnsError, match="zip_name"):
        read_feed_files(spark, str(tmp_path), layouts.ZIP_CURRENT)


def test_feeds_are_read_from_raw_provider_files(spark, tmp_path):
    zip_record = '501,"a, st",202605.0,250000,NA,3,4,5,6,7,8,9,1200,checked'
    (tmp_path / "zip_listings.csv").write_text(
        f"{HISTORY_HEADER},sq.ft,note\n{zip_record}\nfootnote\n"
    )
    sale_record = [
        "2026-04-30",
        "90",
        "zip code",
        '"Zip Code: 00501"',
        "All Residential",
        *"12345678",
    ]
    with gzip.open(tmp_path / "sale_tracker.tsv.gz", "wt") as file:
        file.write(
            "\n".join(map("\t".join, [layouts.SALE_TRACKER.required, sale_record]))
        )
    (tmp_path / "county_listings").mkdir()
    county_text = (
        ",".join(reversed(layouts.COUNTY_HISTORY.required)) + "\n,,,,,,,9,202605,c,0123"
    )
    (tmp_path / "county_listings" / "north.csv").write_text(county_text)

    inputs = Inputs(spark, tmp_path)
    assert sorted_tuples(
        inputs.zips.trailing(3), "zip", "period", *layouts.ZIP_MEASURES[:2]
    ) == [("00501", date(2026, 5, 1), 250_000.0, None)]
    assert inputs.zips.of_markets(["00501"], ["sq.ft"]).first()["sq.ft"] == 1200.0
    assert sorted_tuples(inputs.sales.panel(), "zip", "avg_sale_to_list") == [
        ("00501", 8.0)
    ]
    assert sorted_tuples(inputs.counties.trailing(3), "county_fips", layouts.PRICE) == [
        ("0123", 9.0)
    ]


def write_files(folder, contents: dict[str, str]) -> None:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
        os.utime(folder / name, (1, 1))


def test_files_with_same_name_can_differ_in_column_order_and_extra_columns(
    spark, tmp_path
):
    columns = [*layouts.ZIP_HISTORY.required, "sq.ft"]
    values = ["town", "202605", "400000", *"12345", "0.7", "8", "9", "1200"]
    north_csv = f"{','.join(columns[:-1])}\n{','.join(['north', *values[:-1]])}"
    south_csv = f"{','.join(columns[::-1])}\n{','.join(['south', *values][::-1])}"
    write_files(
        tmp_path / "zip_listings",
        {"region=n/data.csv": north_csv, "s/deep/data.csv": south_csv},
    )
    feed = Inputs(spark, tmp_path).zips
    assert feed.metrics == (*layouts.ZIP_MEASURES, "sq.ft")
    assert sorted_tuples(
        feed.panel(feed.metrics), "zip", layouts.PRICE, "pending_ratio", "`sq.ft`"
    ) == [
        ("north", 400_000, 0.7, None),
        ("south", 400_000, 0.7, 1200),
    ]


def test_read_headers_does_not_scan_entire_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so a full read would fail.
    compressed = gzip.compress(
        b"\xef\xbb\xbfa\tb\r\n" + os.urandom(500_000).hex().encode()
    )
    (tmp_path / "cut off 100%.tsv.gz").write_bytes(compressed[:-1000])
    (tmp_path / "empty.csv.gz").write_bytes(gzip.compress(b""))
    write_files(
        tmp_path, {"deep/unended.csv": "é,f", "blank.csv": "\nx", "_hidden": "g"}
    )
    assert sorted_tuples(read_headers(spark, str(tmp_path)), "header") == [
        ("",),
        ("a\tb",),
        ("é,f",),
    ]


def test_header_read_falls_back_to_scan_for_spark_only_codec(spark, tmp_path):
    (tmp_path / "a.csv.deflate").write_bytes(
        zlib.compress(f"{CURRENT_HEADER}\n1,t,2".encode())
    )
    records_df = read_feed_files(spark, str(tmp_path), layouts.ZIP_CURRENT)
    assert sorted_tuples(records_df) == [("a.csv.deflate", "1", "t", "2")]


def test_folder_is_scanned_once_and_one_header_is_dropped_per_file(spark, tmp_path):
    folder = tmp_path / "zip_listings"
    folder.mkdir()
    lines = [
        f"{code},town,202605{',7' * 9},{os.urandom(2000).hex()}" for code in range(1000)
    ]
    for name, repeated_headers in {
        "north.csv.gz": [],
        "south.csv.gz": [f"{HISTORY_HEADER},note"],
    }.items():
        text = "\n".join([f"{HISTORY_HEADER},note", *lines, *repeated_headers])
        (folder / name).write_bytes(gzip.compress(text.encode()))

    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_bytes_read()
    feed = Inputs(spark, tmp_path).zips
    assert (feed.trailing(3).count(), feed.panel().count()) == (2000, 2001)
    total_bytes = sum(path.stat().st_size for path in folder.iterdir())
    assert total_bytes <= get_bytes_read() - bytes_before < 1.1 * total_bytes


def test_small_files_are_coalesced_into_few_partitions(
    spark, tmp_path, session_settings
):
    parallelism = spark.sparkContext.defaultParallelism
    zip_codes = [str(code) for code in range(10 * parallelism)]
    write_files(
        tmp_path,
        {f"{code}.csv": f"{CURRENT_HEADER}\n{code},town,1" for code in zip_codes},
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "4m"})
    assert read_headers(spark, str(tmp_path)).rdd.getNumPartitions() <= parallelism
    records_df = read_feed_files(spark, str(tmp_path), layouts.ZIP_CURRENT)
    assert len(records_df.inputFiles()) <= parallelism
    assert collect_by_key(records_df, "postal_code", "source_name") == {
        code: f"{code}.csv" for code in zip_codes
    }


def test_coalesce_small_files_preserves_large_file_splits(
    spark, tmp_path, session_settings
):
    write_files(
        tmp_path,
        {"large": ("x" * 999 + "\n") * 300} | {str(n): "s" for n in range(200)},
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "50000"})
    lines_df = coalesce_small_files(spark.read.text(str(tmp_path)), "value")
    row_partitions = sorted_tuples(
        lines_df.selectExpr("value = 's'", "spark_partition_id()")
    )
    assert len(row_partitions) == 500
    assert (
        len({partition_id for is_small, partition_id in row_partitions if not is_small})
        == 6
    )


def test_landed_feed_is_read_as_text_without_format_detection(
    spark, tmp_path, monkeypatch
):
    files_df = make_audited_files(
        spark, {"north": f"{HISTORY_HEADER}\n501,town,202605,7"}, "zip_history"
    )
    land_files(files_df, str(tmp_path / "landing"))
    monkeypatch.setattr(
        paths, "first_file", lambda *_: pytest.fail("the folder was listed")
    )
    feed = LandedInputs(Inputs(spark, tmp_path), str(tmp_path / "landing")).zips
    assert sorted_tuples(feed.panel(), "zip", layouts.PRICE) == [("00501", 7)]


def test_single_invalid_file_fails_entire_feed(spark, tmp_path):
    invalid_header = HISTORY_HEADER.replace("pending_ratio", "other")
    write_files(
        tmp_path / "zip_listings",
        {"good.csv": HISTORY_HEADER, "bad.csv": invalid_header},
    )
    with pytest.raises(MissingColumnsError, match="bad.csv.*pending_ratio"):
        Inputs(spark, tmp_path).zips.panel()


def test_parquet_is_detected_in_folder_without_extension(spark, tmp_path):
    records = {
        "zip_listings": make_listing("1", "202605"),
        "hpi_metro_lines": {"csv_line": "a"},
    }
    for name, record in records.items():
        input_frame(spark, name, [record]).write.parquet(str(tmp_path / name))
    inputs = Inputs(spark, tmp_path)
    assert sorted_tuples(inputs.zips.panel(), "zip") == [("00001",)]
    assert sorted_tuples(inputs.read("hpi_metro_lines")) == [("a",)]


def test_gzip_text_feed_is_repartitioned_and_parsed_once(spark, tmp_path):
    with gzip.open(tmp_path / "zip_listings.csv.gz", "wt") as file:
        file.write(f"{HISTORY_HEADER}\r\n501,town,202605,7\r\n\r\n{HISTORY_HEADER}")
    feed = Inputs(spark, tmp_path).zips
    plan = feed.raw._jdf.queryExecution().executedPlan().toString()
    assert plan.index("from_csv") < plan.index("Exchange")
    assert sorted_tuples(feed.panel(), "zip", layouts.PRICE) == [
        ("00501", 7),
        ("postal_code", None),
    ]
    views = (
        feed.panel(),
        feed.trailing(3),
        feed.of_markets(["00501"], [layouts.PRICE]),
    )
    [materialized_file] = {file for df in views for file in df.inputFiles()}
    assert materialized_file.endswith(".parquet")


def test_files_with_same_mtime_are_numbered_in_path_order(spark, tmp_path):
    write_files(tmp_path / "acs_payloads", {"b.json": "second", "a.json": "first"})
    assert sorted_tuples(Inputs(spark, tmp_path).read("acs_payloads")) == [
        (1, "first"),
        (2, "second"),
    ]


def test_auxiliary_feeds_are_read_from_raw_provider_files(spark, tmp_path):
    contents = {
        "macro_files/RATE.csv": "DATE,RATE\n2026-05-01,4.25\n",
        "macro_catalog.csv": "units,series_id,label,freq,note\npercent,RATE,,monthly,x\n",
        "hpi_state_lines.csv": "EL,2024,3,250.10\n",
        "acs_payloads/first.json": json.dumps(
            [[ZIP_FIELD, "B01003_001E"], ["00501", "12"]]
        ),
        "fetch_states/older.json": '{"s": {"etag": "old"}}',
        "fetch_states/newer.json": '{"s": {"etag": "new"}}',
    }
    for mtime, (name, text) in enumerate(contents.items(), start=1):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))
    read = Inputs(spark, tmp_path).read
    assert sorted_tuples(macro_series(read("macro_files"), read("macro_catalog"))) == [
        ("RATE", date(2026, 5, 1), 4.25, "RATE", "monthly", "percent")
    ]
    assert sorted_tuples(parse_state_index(read("hpi_state_lines")), "hpi") == [
        (250.1,)
    ]
    assert sorted_tuples(demographics(read("acs_payloads")), "zip", "population") == [
        ("00501", 12.0)
    ]
    assert sorted_tuples(parse_latest_versions(read("fetch_states")), "etag") == [
        ("new",)
    ]


def test_only_zip_feed_is_required(spark, tmp_path):
    inputs = Inputs(spark, tmp_path)
    assert inputs.counties.panel().isEmpty()
    assert inputs.sales.panel().isEmpty()
    with pytest.raises(MissingTableError, match="zip_listings"):
        inputs.zips.panel()


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="pending_ratio, zip_name"):
        ZipFeed(
            input_frame(spark, "zip_listings", []).drop("zip_name", "pending_ratio")
        )
    input_frame(spark, "zip_listings", []).write.parquet(
        f"{tmp_path}/listing_releases.parquet"
    )
    with pytest.raises(MissingColumnsError, match="published_at"):
        Inputs(spark, tmp_path).read("listing_releases")


def test_market_lookup_matches_padded_and_unpadded_zip_codes(spark):
    zip_codes = ["501", "0501", "00501", "000501", "1", "50100", "00501-1234", "", None]
    feed = ZipFeed(
        input_frame(
            spark, "zip_listings", [make_listing(code, "202605") for code in zip_codes]
        )
    )
    assert sorted_tuples(feed.of_markets(["00501"]), "zip") == [("00501",)] * 3
    assert sorted_tuples(feed.of_markets(["000501"]), "zip") == [("000501",)]


def test_macro_columns_are_resolved_by_position(spark):
    contents = {
        "A": "2025-12-01,9\r\n 2026-02-01 ,x, 4.6 \r\n2026-01-01,.\r\n2026-01-01,\r\n2026-02-30,1",
        "long": "DATE,long\n" + "2026-01-01,1\n" * (2 * RECORDS_PER_BLOCK + 1),
        "header only": "observation_date,B",
        "failed": None,
        "uncatalogued": "DATE,C\n2026-01-01,1",
    }
    files = [dict(series_id=name, file_text=text) for name, text in contents.items()]
    catalog = [
        dict(series_id=name)
        for name in ("A", "long", "header only", "failed", "absent")
    ]
    series_df = macro_series(
        input_frame(spark, "macro_files", files),
        input_frame(spark, "macro_catalog", catalog),
    )
    assert sorted_tuples(series_df.filter("series_id != 'long'")) == [
        *[("A", date(2026, 1, 1), None, "A", "", "")] * 2,
        ("A", date(2026, 2, 1), 4.6, "A", "", ""),
    ]
    assert series_df.filter("series_id = 'long'").count() == 2 * RECORDS_PER_BLOCK + 1


def test_price_index_unions_state_and_metro_layouts(spark):
    state_lines = [
        "EL,1975,1,69.15,surplus",
        "EL,1975,4",
        "EL,75,1,1",
        "EL,1975,5,1",
        "a footnote",
        "",
    ]
    metro_lines = [
        '"Zanwick, EL",01018,2026,2,250.12,( 4.20)',
        '"Zanwick, EL",,1975,3,-,-',
    ]
    input_dfs = (
        input_frame(spark, "hpi_state_lines", [dict(csv_line=line) for line in lines])
        for lines in (state_lines, metro_lines)
    )
    assert sorted_tuples(price_index(*input_dfs)) == [
        ("metro", "Zanwick, EL", "01018", 2026, 2, date(2026, 4, 1), 250.12, 4.2),
        ("metro", "Zanwick, EL", None, 1975, 3, date(1975, 7, 1), None, None),
        ("state", "EL", "EL", 1975, 1, date(1975, 1, 1), 69.15, None),
        ("state", "EL", "EL", 1975, 4, date(1975, 10, 1), None, None),
    ]


def test_census_payload_parsing_is_all_or_nothing(spark):
    header = ["B25003_002E", ZIP_FIELD, "B25003_001E", "B19013_001E", "B19013_001E"]
    records = [
        ["60", '1 "[{true', 100, "-666666666", "5"],
        [" 1 ", "2", "0", -1],
        [None, "3"],
        [],
    ]
    valid_json = json.dumps([header, *records])
    malformed = [
        valid_json[:-1],
        valid_json + "]",
        "error",
        json.dumps([header]),
        json.dumps(header),
    ]
    malformed += [
        json.dumps([header, records[0], bad_row])
        for bad_row in (None, [True], [["1"]], [{}], "1")
    ]
    payloads = [
        dict(batch_id=index, payload=text)
        for index, text in enumerate([valid_json, *malformed])
    ]
    census_df = demographics(input_frame(spark, "acs_payloads", payloads))
    assert sorted_tuples(
        census_df, "zip", "population", "median_household_income", "homeownership_rate"
    ) == [
        ('1 "[{true', None, None, 0.6),
        ("2", None, -1.0, None),
        ("3", None, None, None),
        (None, None, None, None),
    ]


def test_latest_valid_fetch_state_entry_replaces_all_fields(spark):
    contents = [
        '{"a": {"etag": "1", "content_length": "9"}, "b": {"etag": "1"}, "c": {"etag": "1"}}',
        '{"a": {"etag": "3"}, "a": {"etag": "\\"2\\"", "other": [1]}, "b": {}}',
        '{"c": {"etag": "cut off"}, "d": {"et',
        '{"c": {"etag": "beside a number"}, "d": 5}',
        '{"c": {"etag": "beside a null"}, "d": null}',
        '[{"c": {"etag": "in a list"}}]',
        None,
    ]
    states = [
        dict(state_id=index, file_text=text) for index, text in enumerate(contents)
    ]
    versions_df = parse_latest_versions(input_frame(spark, "fetch_states", states))
    assert sorted_tuples(
        versions_df, "source_name", "state_id", "etag", "content_length"
    ) == [
        ("a", 1, '"2"', None),
        ("b", 1, None, None),
        ("c", 0, "1", None),
    ]
