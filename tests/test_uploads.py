import random

from hammerlot.plans.submissions import load_uploads
from hammerlot.sources.schemas import SCHEMAS
from hammerlot.sources.store import Store
from hammerlot.sources.uploads import (
    WHOLE_FILE,
    WHOLE_RECORD,
    read_upload,
    write_upload,
)
from tests.support import HOUR, TICK, day, create_table_df, collect_sorted_rows

CSV_HEADER = ",".join(SCHEMAS["item_requests"].names)
CSV_FRAGMENTS = [*'",\\\n\r \t#\0\ufeffa', '""', "\r\n", "é😀", "null"]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rng = random.Random(0)
    titles = [None, "", "x" * 30_000, *CSV_FRAGMENTS]
    titles += [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(2, 6))) for _ in range(2000)
    ]
    rows = [
        (i, None, -1, title, "9999999999999999.99", None, day(-40_000), day(1) + TICK)
        for i, title in enumerate(titles)
    ]
    requests_df = create_table_df(spark, "item_requests", rows)
    write_upload(requests_df, str(tmp_path / "csv"))

    upload_df = read_upload(spark, str(tmp_path / "csv"), "item_requests")
    assert collect_sorted_rows(
        upload_df.filter("status = 'loaded'"), *requests_df.columns
    ) == collect_sorted_rows(requests_df)


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic records: all but the first two are deliberately malformed.
    lines = [
        CSV_HEADER,
        "1,1,1,Lamp,5.5,,2024-01-09T00:00:00+01:00,2024-01-01T00:00:00Z",
        '2,1,1,"Lamp, red", 5 ,,2024-01-09 00:00:00,"2024-01-01T00:00:00Z"',
        "3,1,1,Lamp,cheap,,later,2024-01-01T00:00:00Z",
        "4,1,1,Lamp,1.005,,,2024-01-01T00:00:00Z",
        "5,99999999999999999999,1,Lamp,1,,,2024-01-01T00:00:00Z",
        "6,1,1,Lamp,1,,2024-02-30T00:00:00Z,2024-01-01T00:00:00Z",
        "7,1",
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "unix.csv").write_text("\n".join([lines[0], *lines[3:]]))
    (tmp_path / "csv" / "windows.csv").write_text(
        "\r\n".join([*lines[:3], ""]), newline=""
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    load_uploads(session, str(tmp_path / "csv"), tmp_path)

    store = Store(spark, tmp_path, "uploaded_item_requests")
    assert collect_sorted_rows(
        store.read("item_requests"), "title", "starting_price", "closed_at"
    ) == [
        ("Lamp", 5.5, day(9) - HOUR),
        ("Lamp, red", 5, day(9)),
    ]
    assert collect_sorted_rows(
        store.read("upload_quarantine"), "bad_field", "bad_text"
    ) == [
        (WHOLE_RECORD, "7,1"),
        ("closed_at", "2024-02-30T00:00:00Z"),
        ("seller_id", "99999999999999999999"),
        ("starting_price", "1.005"),
        ("starting_price", "cheap"),
    ]


def test_malformed_records_do_not_affect_valid_records(spark, tmp_path):
    # Synthetic records: the first and last are deliberately malformed.
    titles = ["Lamp", '"Lamp, red"', '"Two\nlines"', '5" nail'] * 25
    valid_records = [
        f"{i},2,3,{title},5,,,2024-01-01T00:00:00Z" for i, title in enumerate(titles)
    ]
    lines = [CSV_HEADER, '-1,2,3,"Lamp', *valid_records, "," * 1_100_000]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    upload_df = read_upload(session, str(tmp_path), "item_requests")

    expected = list(enumerate(title.strip('"') for title in titles))
    assert (
        collect_sorted_rows(
            upload_df.filter("status = 'loaded'"), "request_id", "title"
        )
        == expected
    )
    quarantined_df = upload_df.filter("status != 'loaded'").selectExpr(
        "bad_field", "length(bad_text)"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (WHOLE_RECORD, 12),
        (WHOLE_RECORD, 1_100_000),
    ]


def test_malformed_files_do_not_block_valid_files(spark, tmp_path):
    # Synthetic files: all but the first are deliberately malformed.
    record = "1,2,3,Lamp,5,,2024-01-09T00:00:00Z,2024-01-01T00:00:00Z\n"
    files = {
        "marked": f"\ufeff{CSV_HEADER}\n{record}",
        "swapped": CSV_HEADER.replace("seller_id,category_id", "category_id,seller_id")
        + f"\n{record}",
        "headless": record,
        "unclosed": f'{CSV_HEADER}\n1,2,3,"Lamp',
        "wide": f"{CSV_HEADER}\n{',' * 30_000}\n{record}",
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")

    upload_df = read_upload(spark, str(tmp_path), "item_requests")
    records = collect_sorted_rows(upload_df, "source_file", "bad_field")
    assert [(file.rpartition("/")[2], bad_field) for file, bad_field in records] == [
        ("headless", WHOLE_FILE),
        ("marked", None),
        ("swapped", WHOLE_FILE),
        ("swapped", WHOLE_FILE),
        ("unclosed", WHOLE_RECORD),
        ("wide", WHOLE_RECORD),
        ("wide", None),
    ]
