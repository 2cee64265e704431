"""Test card clearing file ingestion. Files and card references are synthetic and deliberately malformed."""

import hashlib

import pytest

from cofferlake.clearing import deliveries, jobs
from cofferlake.clearing.deliveries import LAYOUTS
from cofferlake.sources.contracts import SETTLEMENT_TOTALS
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.text_files import delivered_lines
from tests.bank import BankBuilder, make_clearing_file, make_detail_line, expected_token
from tests.results import Rows, read_parquet_as_text

HEADER, COLUMNS, _ = make_clearing_file()

MALFORMED_FILES = [
    ("encoding", [HEADER + "\N{REPLACEMENT CHARACTER}"]),
    ("no_header", ["", ""]),
    ("no_header", [COLUMNS, "Z,0"]),
    ("no_column_line", [HEADER, COLUMNS]),
    ("no_column_line", [HEADER, HEADER, COLUMNS, "Z,0"]),
    ("no_end", [HEADER, COLUMNS, make_detail_line("A")]),
    ("no_end", [HEADER, COLUMNS, "Z,0,0"]),
    ("unknown_record", [HEADER, COLUMNS, "Z,0", "Z,0"]),
    ("count", [HEADER, COLUMNS, make_detail_line("A"), "Z,01"]),
    ("bad_header", [HEADER.replace("Z,", ","), COLUMNS, "Z,0"]),
    ("bad_header", ["H,HUB", "", COLUMNS, "Z,0", ""]),
]

MIXED_VALIDITY_FILE = make_clearing_file(
    make_detail_line("A", network=""),
    make_detail_line("A", merchant_name='"Vex, ""Orl"" & Kin"'),
    make_detail_line("A", network=""),
    make_detail_line("B", settlement_amount="1e3", clearing_date="2026-8-2"),
    make_detail_line(""),
    "D,C,,CARD-1",
    make_detail_line("E", card_reference="CARD-9"),
    "T,net,EUR,x,1",
    "T,net,EUR,7,70",
    "T,net,EUR,8,80",
)


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    bank.add("cards", 1)
    bank.add("cards", 1, day="2026-07-21", is_deleted=True)
    bank.add("transactions", 5, transaction_reference="A")
    bank.add("transactions", 4, transaction_reference="A")
    for i, (_, lines) in enumerate(MALFORMED_FILES):
        bank.delivery(100 + i, "2026-08-01 05:00", lines)
    layout_v2 = LAYOUTS[2]
    bank.delivery(1, "2026-08-03 05:00", MIXED_VALIDITY_FILE)
    bank.delivery(2, "2026-08-03 05:00", MIXED_VALIDITY_FILE, first_line=7)
    bank.delivery(3, "2026-08-04 05:00", make_clearing_file(make_detail_line("F")))
    bank.delivery(
        4,
        "2026-09-02 05:00",
        make_clearing_file(
            make_detail_line("G", layout_v2), day="2026-09-02", layout=layout_v2
        ),
    )
    bank.delivery(
        5,
        "2026-09-03 05:00",
        make_clearing_file(day="2026-09-03", layout=(*layout_v2, "network")),
    )
    bank.delivery(
        6,
        "2026-08-05 05:00",
        make_clearing_file("T,net,EUR,0,0", day="2026-08-05", revision=2),
    )
    bank.delivery(
        7,
        "2026-08-06 05:00",
        make_clearing_file(make_detail_line("H"), day="2026-08-05"),
    )
    bank.delivery(
        8,
        "2026-08-06 05:00",
        make_clearing_file(make_detail_line("I"), day="2026-08-05", sequence=2),
    )
    return run_jobs(
        bank,
        "silver_card_settlements",
        "clearing_detail_records",
        "clearing_quarantine",
        "clearing_file_verdicts",
        "clearing_layout_drift",
    )


def test_malformed_file_reports_first_validation_error(results):
    errors = dict(results["clearing_file_verdicts"].pick("delivery_id", "fault"))
    assert [errors[100 + i] for i in range(len(MALFORMED_FILES))] == [
        error for error, _ in MALFORMED_FILES
    ]


def test_layout_is_validated_against_contract_effective_on_arrival_date(results):
    drift = results["clearing_layout_drift"].pick(
        "delivery_id", "contract_version", "column_name", "kind"
    )
    assert drift == [
        (4, 1, "merchant_name", "column_removed"),
        (5, 2, "*", "reordered"),
    ]


def test_rejected_record_does_not_block_valid_record_with_same_reference(results):
    records = results["clearing_detail_records"]
    assert records.pick("line_no", "transaction_reference", delivery_id=1) == [
        (4, "A"),
        (9, "E"),
    ]
    assert records.pick("raw_payload", line_no=4) == [
        MIXED_VALIDITY_FILE[3].replace("CARD-1", expected_token("CARD-1"))
    ]


def test_quarantined_records_report_first_rejection_reason(results):
    quarantined = results["clearing_quarantine"]
    assert quarantined.pick(
        "delivery_id", "line_no", "reason", "column_name", "offending_value"
    ) == [
        (1, 3, "null in a non-nullable column", "network", None),
        (
            1,
            5,
            "primary key is duplicated within the batch",
            "transaction_reference",
            None,
        ),
        (
            1,
            6,
            "value does not parse as its declared type",
            "clearing_date",
            "2026-8-2",
        ),
        (1, 7, "primary key is null", "transaction_reference", None),
        (1, 8, "wrong field count", "*", None),
        (4, 3, "breaking drift", "*", None),
    ]
    assert quarantined.pick("raw_payload", line_no=8) == [
        f"D,{expected_token('C')},,{expected_token('CARD-1')}"
    ]


def test_settlements_use_latest_revision_per_sequence_and_keep_unmatched_lines(results):
    lines = results["silver_card_settlements"].pick(
        "transaction_reference", "card_id", "transaction_id"
    )
    assert lines == [("A", 1, 4), ("E", None, None), ("I", 1, None)]


def test_card_reference_in_any_field_is_tokenised_without_blocking_ingestion(
    spark, run_jobs, tmp_path
):
    bank = BankBuilder()
    echo_layout = (*LAYOUTS[2], "echo")
    file_with_leaks = make_clearing_file(
        make_detail_line(
            "A",
            card_reference="CARD-2",
            clearing_date="soon",
            merchant_name="for CARD-2",
        ),
        make_detail_line("B", merchant_name="xCARD-2x"),
        make_detail_line("C", card_reference="CARD-3", settlement_amount="CARD-1"),
        make_detail_line(
            "of CARD-3", card_reference="Q7Z", merchant_name="Q7Z", presentment="iQ7Zi"
        ),
        "T,CARD-3,EUR,CARD-2,1",
    )
    bank.delivery(1, "2026-08-03", file_with_leaks)
    bank.delivery(
        2,
        "2026-08-04",
        make_clearing_file(
            make_detail_line("E", echo_layout, echo="CARD-1"),
            day="2026-08-04",
            layout=echo_layout,
        ),
    )
    bank.delivery(
        3,
        "2026-08-05",
        make_clearing_file(
            make_detail_line("F", card_reference="0001"), day="2026-08-05"
        ),
    )
    results = run_jobs(bank, "clearing_detail_records", "clearing_quarantine")
    assert results["clearing_detail_records"].pick(
        "delivery_id", "line_no", "transaction_reference", "masked_pan"
    ) == [
        (1, 4, "B", "999000******0001"),
        (1, 6, expected_token("of CARD-3"), "999000******0001"),
        (3, 3, "F", expected_token("999000******0001")),
    ]
    assert results["clearing_quarantine"].pick(
        "delivery_id", "line_no", "offending_value"
    ) == [
        (1, 3, "soon"),
        (1, 5, expected_token("CARD-1")),
        (2, 3, None),
    ]
    ingest_summary = jobs.ingest_card_settlements(
        spark, results.data_dir, lake_root=str(tmp_path)
    )
    assert Rows.of(ingest_summary).pick(
        "delivery_id", "rows_landed", "rows_quarantined"
    ) == [(1, 2, 2), (2, 0, 1), (3, 1, 0)]
    lake_text = read_parquet_as_text(str(tmp_path))
    assert (
        "CARD-" not in lake_text and ",Q7Z," not in lake_text and ",iQ7Zi," in lake_text
    )


def test_detects_duplicate_files_regardless_of_line_splits_or_numbering(
    spark, extracts_of
):
    bank = BankBuilder()
    lines = make_clearing_file(make_detail_line("A"), make_detail_line("B"))
    bank.delivery(1, "2026-08-03", lines)
    bank.delivery(2, "2026-08-04", lines, first_line=5)
    bank.delivery(3, "2026-08-05", ["\n".join(lines[:3]), *lines[3:]])
    bank.delivery(
        4,
        "2026-08-06",
        make_clearing_file(make_detail_line("B"), make_detail_line("A")),
    )
    classified = Rows.of(
        deliveries.classify_deliveries(
            Extracts(spark, extracts_of(bank)).clearing_lines
        )
    )
    assert classified.pick("delivery_id", "outcome") == [
        (1, "landed"),
        (2, "duplicate"),
        (3, "duplicate"),
        (4, "conflict"),
    ]


def test_renamed_card_field_is_still_tokenised_in_quarantine(spark, extracts_of):
    renamed_layout = tuple(
        name.replace("card_reference", "card") for name in LAYOUTS[1]
    )
    bank = BankBuilder()
    bank.delivery(
        1,
        "2026-08-03",
        make_clearing_file(make_detail_line("A"), layout=renamed_layout),
    )
    (payload,) = Rows.of(jobs.clearing_quarantine(spark, extracts_of(bank))).pick(
        "raw_payload"
    )
    assert expected_token("CARD-1") in payload and "CARD-1" not in payload


def test_multi_split_read_preserves_line_numbers_and_checksum(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    file_lines = make_clearing_file(
        "", *(make_detail_line(f"Ré{number}") for number in range(60))
    )
    content = "".join(line + "\n" for line in file_lines).encode()
    (tmp_path / "sound.csv").write_bytes(content)
    (tmp_path / "garbled.csv").write_bytes(content.replace("é".encode(), b"\xff"))
    with delivered_lines(session, str(tmp_path)) as lines:
        assert Rows.of(lines).pick(
            "line_no", "line_text", file_name="sound.csv"
        ) == list(enumerate(file_lines, 1))
        summaries = Rows.of(
            deliveries.summarise_deliveries(lines).join(
                deliveries.compute_checksums(lines), "delivery_id"
            )
        )
    assert summaries.pick("file_name", "fault") == [
        ("garbled.csv", "encoding"),
        ("sound.csv", None),
    ]
    assert summaries.pick("checksum", fault=None) == [
        hashlib.sha256(content).hexdigest()
    ]
