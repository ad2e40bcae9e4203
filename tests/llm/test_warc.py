"""Test lossless WARC round trips and corruption detection. All test data is synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from clickspark.llm import warc
from clickspark.llm.warc_records import RecordReader, WarcError, encode_record
from tests.llm.corpus import to_sorted_tuples, generate_text, add_conflicting_columns

LONG, SHORT = generate_text(1, 100), "x" * 99
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 4
PAGES = [
    (5, "http://a.example/", LONG),
    (2, "http://b.example/é x\r\nWARC-Type: bogus", LONG),
    (2, "http://b.example/", LONG),
    (None, None, LONG),
    (7, None, SHORT),
    (8, "", SHORT),
    (9, "http://c.example/", None),
    (10, "http://c.example/", ""),
    (11, "http://d.example/", WARC_LIKE_PAYLOAD),
    (12, "http://e.example/", generate_text(2, 90_000)),
    (13, "http://f.example/", "é" * 50),
    *((page_id, "http://f.example/", "é" * 50) for page_id in range(100, 160)),
]


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def expected_row(page_id, _, html):
    payload = (html or "").encode()
    canonical_id = min(
        i for i, _, other_html in PAGES if i is not None and other_html == html
    )
    refers_to = (
        canonical_id if len(payload) >= 100 and page_id != canonical_id else None
    )
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_pages_and_payloads_round_trip(spark, tmp_path, request, limits):
    request.getfixturevalue(limits)
    archive_dir = str(tmp_path / "crawl 1%")
    files_df = warc.write_archives(create_pages_df(spark, PAGES), archive_dir)
    assert sum(row.records for row in files_df.collect()) == len(PAGES)

    records_df = warc.read_archives(spark, archive_dir)
    resolved_df = warc.resolve_revisits(records_df).drop("target_uri")
    assert to_sorted_tuples(resolved_df) == to_sorted_tuples(
        [expected_row(*page) for page in PAGES]
    )
    payloads = {
        row.payload for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for _, _, html in PAGES}


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    archive_dir = str(tmp_path / "crawl")
    warc.write_archives(create_pages_df(spark, []), archive_dir)
    assert warc.resolve_revisits(warc.read_archives(spark, archive_dir)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archives(create_pages_df(spark, PAGES), archive_dir)


def test_each_record_is_one_gzip_member_with_correct_offset():
    blocks = [b"", generate_text(3, 30_000).encode(), WARC_LIKE_PAYLOAD.encode()]
    members = [encode_record({"WARC-Type": "resource"}, block, 6) for block in blocks]
    records = list(RecordReader(io.BytesIO(b"".join(members))))
    assert [record.block for record in records] == blocks
    assert [record.offset for record in records] == [
        0,
        len(members[0]),
        len(b"".join(members[:2])),
    ]
    assert all(
        gzip.decompress(member).startswith(b"WARC/1.1\r\n") for member in members
    )


def test_reads_base32_digests_and_folded_headers_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = (
        b"WARC/1.0\r\nWARC-Block-Digest: sha1:%s\r\nNote: a\r\n b\r\ncontent-length: 3"
    )
    (record,) = RecordReader(
        io.BytesIO(gzip.compress(header % digest + b"\r\n\r\nabc\r\n\r\n"))
    )
    assert (record.fault(), record.fields["note"]) == (None, "a b")


@pytest.mark.parametrize(
    "damage",
    [
        lambda member: member[:-3],
        lambda member: member[:-8] + bytes(8),
        lambda member: member + b"junk",
        lambda member: gzip.compress(gzip.decompress(member) * 2),
        lambda member: gzip.compress(
            gzip.decompress(member).replace(b"Length: 5", b"Length: 6")
        ),
        lambda member: gzip.compress(
            gzip.decompress(member).replace(b"Length: 5", b"Length: x")
        ),
    ],
)
def test_corrupt_framing_raises_warc_error(damage):
    with pytest.raises(WarcError):
        list(RecordReader(io.BytesIO(damage(encode_record({}, b"hello", 6)))))


def test_digest_mismatch_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    valid_record = encode_record({"WARC-Type": "resource"}, b"hello", 6)
    corrupt_record = gzip.compress(
        gzip.decompress(valid_record).replace(b"hello", b"jello")
    )
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + valid_record + valid_record[:20]
    )
    errors = [
        row.error
        for row in warc.read_archives(spark, str(tmp_path), strict=False).collect()
    ]
    assert errors[:2] == ["warc-block-digest does not match", None]
    assert errors[2:] == ["the file ends inside a gzip member"]
    with pytest.raises(Exception, match="does not match"):
        warc.read_archives(spark, str(tmp_path)).collect()
