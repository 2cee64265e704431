"""Test that raw files are identified and validated by byte content. All records and corruptions are synthetic."""

import json
import os
from hashlib import sha256

import pytest
from cofferlake.errors import QualityError
from cofferlake.ingest.inbound_files import land_folder
from cofferlake.ingest.sanctions import get_accepted_entities
from cofferlake.privacy.vault import Vault
from cofferlake.sources import files
from cofferlake.sources.contracts import SANCTIONS_ENTITIES, SETTLEMENTS
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import Lake
from cofferlake.sources.text_files import with_delivery_metadata, delivered_lines
from cofferlake.streaming.inbound import catch_up
from tests.bank import (
    BankBuilder,
    make_clearing_file,
    make_detail_line,
    make_sanctions_line,
)
from tests.results import Rows, assert_same_rows, read_parquet_bytes


def content(*records, ending="\n", **header):
    return "".join(
        line + ending for line in make_clearing_file(*records, **header)
    ).encode()


# Clearing files in arrival order: file name -> (content, outcome, failure reason, detail rows landed).
CLEARING_CASES = {
    "first [a]+%.csv": (
        content(make_detail_line("A"), make_detail_line("B")),
        "landed",
        None,
        2,
    ),
    "copy.csv": (
        content(make_detail_line("A"), make_detail_line("B")),
        "duplicate",
        None,
        0,
    ),
    "crlf.csv": (
        content(make_detail_line("A"), make_detail_line("B"), ending="\r\n"),
        "conflict",
        None,
        0,
    ),
    "garbled.csv": (
        content(make_detail_line("?"), sequence=2).replace(b"?", b"\xff"),
        "malformed",
        "encoding",
        0,
    ),
    "garbled otherwise.csv": (
        content(make_detail_line("?"), sequence=2).replace(b"?", b"\xfe"),
        "malformed",
        "encoding",
        0,
    ),
    "replacement.csv": (
        content(make_detail_line("\ufffd"), sequence=2, ending="\r\n"),
        "landed",
        None,
        1,
    ),
    "marked.csv": (b"\xef\xbb\xbf" + content(sequence=3), "malformed", "no_header", 0),
    "empty one.csv": (b"", "malformed", "no_header", 0),
    "empty again.csv": (b"", "duplicate", "no_header", 0),
}
ENTITIES = [
    *(make_sanctions_line(f"e{i % 150}", caption=f"Zoë {i}") for i in range(200)),
    "",
    "not JSON",
]
SANCTIONS_FILE = "\n".join(ENTITIES).encode()

# Sanctions lists: (content, version in index.json, outcome, entities landed).
SANCTIONS_CASES = [
    (SANCTIONS_FILE, "v1", "landed", 150),
    (SANCTIONS_FILE, "v2", "duplicate", 0),
    (SANCTIONS_FILE + b"\n", "v1", "conflict", 0),
    (SANCTIONS_FILE + b"\n\xff", "v3", "malformed", 0),
    (SANCTIONS_FILE + b"\n\n", None, "malformed", 0),
    (b"", "v4", "landed", 0),
]


def deliver_file(folder, delivery_id, name, data):
    (
        folder := folder / f"delivery_id={delivery_id}" / f"received_at={delivery_id}"
    ).mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(data)
    os.utime(folder / name, (1_700_000_000 - delivery_id,) * 2)


@pytest.fixture(scope="module")
def landed(spark, key, tmp_path_factory):
    """Land the test files and return the ``land_folder`` arguments and the delivery outcomes.

    Size limits are lowered so that sanctions lists are read in multiple splits and hashed as a stream.
    """
    root = tmp_path_factory.mktemp("raw")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16000")
    for delivery_id, (name, (data, *_)) in enumerate(CLEARING_CASES.items()):
        deliver_file(root / "inbound/clearing", delivery_id, name, data)
    for delivery_id, (data, version, *_) in enumerate(SANCTIONS_CASES):
        deliver_file(root / "inbound/sanctions", delivery_id, "entities.jsonl", data)
        index = {
            "version": version,
            "last_export": "2026-08-01T06:00:00",
            "resources": [],
        }
        if version:
            deliver_file(
                root / "inbound/sanctions",
                delivery_id,
                "index.json",
                json.dumps(index).encode(),
            )
    arguments = (
        f"{root}/inbound",
        Lake(session, f"{root}/lake"),
        Vault(session, f"{root}/vault"),
        key,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "MAX_WHOLE_FILE_BYTES", 10_000)
        return arguments, Rows.of(land_folder(*arguments, portion_size=8))


def test_sanctions_file_ingestion_matches_payload_ingestion(spark, landed, extracts_of):
    (_, lake, *_), outcomes = landed
    assert outcomes.pick(
        "delivery_id", "checksum", "outcome", "rows_landed", feed="sanctions"
    ) == [
        (i, sha256(data).hexdigest(), *outcome)
        for i, (data, _, *outcome) in enumerate(SANCTIONS_CASES)
    ]
    bank = BankBuilder()
    bank.snapshot(1, "v1", *ENTITIES)
    expected = get_accepted_entities(
        Extracts(spark, extracts_of(bank)).payloads
    ).select(*SANCTIONS_ENTITIES.columns)
    assert_same_rows(Rows.of(lake.bronze(SANCTIONS_ENTITIES)), Rows.of(expected))
    assert Rows.of(lake.quarantine("sanctions")).pick("line_no") == [
        *range(151, 201),
        202,
    ]


def test_land_folder_is_idempotent(landed):
    arguments, outcomes = landed
    before = read_parquet_bytes(arguments[1].root)
    assert_same_rows(Rows.of(land_folder(*arguments)), outcomes)
    assert read_parquet_bytes(arguments[1].root) == before


def test_splits_lines_only_on_lf_and_crlf(spark, tmp_path):
    (tmp_path / "file").write_bytes(b"a\r\n\nb\rc\n\r\nd\r")
    with delivered_lines(spark, str(tmp_path)) as lines:
        assert Rows.of(lines).pick("line_no", "line_text") == [
            (1, "a"),
            (2, ""),
            (3, "b\rc"),
            (4, ""),
            (5, "d\r"),
        ]


def test_rejects_files_with_duplicate_delivery_id(spark, tmp_path):
    deliver_file(tmp_path, 1, "one", b"a")
    deliver_file(tmp_path, 1, "other", b"")
    with pytest.raises(QualityError, match="same delivery number"):
        with_delivery_metadata(files.list_files(spark, str(tmp_path)))
