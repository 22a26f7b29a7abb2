import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from factorloom.llm import jobs, warc
from factorloom.llm.warc_format import compute_digest, encode_record, read_records
from tests.llm.corpus import make_documents_df, read_sample_rows

PAGE_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def build_expected_index(rows) -> Counter:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    index = Counter()
    for page_id, payload in payloads:
        canonical_id = min(
            {
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload
            }
            - {None},
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        index[(page_id, len(payload), digest, *type_and_reference)] += 1
    return index


def record(block: bytes, **headers) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block)


def test_job_indexes_every_page(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    index = jobs.archive_pages(spark, sample_dir).select(INDEX_COLUMNS).collect()
    assert Counter(map(tuple, index)) == build_expected_index(rows)


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = random.randbytes(2**21).hex()
    rows = [
        (7, None, None),
        (3, "", ""),
        (5, "http://a.example/x y\r\nz", warc_like_html),
    ]
    rows += [
        *[(-1, "u", warc_like_html)] * 2,
        (None, "u", warc_like_html),
        (None, "u", "alone"),
        (5, "u", large_html),
    ]
    rows += [(n, "u", "hot") for n in range(100, 400)]
    archive_dir = str(tmp_path / "my archives")
    warc.write_archives(make_documents_df(spark, rows, PAGE_SCHEMA), archive_dir)
    records_df = warc.read_archives(spark, archive_dir)
    index = warc.index_pages(records_df).collect()
    assert Counter(
        tuple(row[name] for name in INDEX_COLUMNS) for row in index
    ) == build_expected_index(rows)
    assert {row.url for row in index} == {
        None,
        "",
        "u",
        "http://a.example/x%20y%0D%0Az",
    }
    payloads = {row.payload for row in records_df.collect()}
    assert payloads == {None, *((html or "").encode() for _, _, html in rows)}
    for row in index[:5]:
        content = Path(archive_dir, row.file.rpartition("/")[2]).read_bytes()
        assert gzip.decompress(content[row.offset :]).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(make_documents_df(spark, rows, PAGE_SCHEMA), archive_dir)


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_archives(
        make_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    )
    assert (
        warc.index_pages(warc.read_archives(spark, str(tmp_path / "none"))).count() == 0
    )


def test_reads_gzip_members_regardless_of_read_size():
    class ShortReadStream(io.BytesIO):
        def read(self, size):
            return super().read(min(size, 3))

    blocks = [b"", b"x" * 100_000, random.randbytes(20_000), b"\r\n\r\n"]
    members = [record(block) for block in blocks]
    for stream_cls in (io.BytesIO, ShortReadStream):
        records = list(read_records(stream_cls(b"".join(members))))
        assert [rec.payload for rec in records] == blocks
        assert [rec.offset for rec in records] == [
            len(b"".join(members[:n])) for n in range(4)
        ]


# The corruption cases below are synthetic.
@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"hello", b"jello", "warc-block-digest does not match"),
        (
            b"Payload-Digest: sha1:",
            b"Payload-Digest: sha1:A",
            "warc-payload-digest does not match",
        ),
        (b"Length: 5", b"Length: 4", "does not end where"),
        (b"Length: 5", b"Length: 999999999999", "does not end where"),
        (b"Length: 5", b"Length: five", "not a number"),
        (b"WARC/1.1", b"HTTP/1.1", "not WARC headers"),
        (b"\r\n\r\n", b"\r\n", "do not end"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, problem):
    valid_record = record(
        b"hello", **{"WARC-Payload-Digest": f"sha1:{compute_digest(b'hello')}"}
    )
    corrupt_record = gzip.compress(gzip.decompress(valid_record).replace(old, new))
    records = list(
        read_records(io.BytesIO(valid_record + corrupt_record + valid_record))
    )
    assert [rec.payload for rec in records] == [b"hello", None, b"hello"]
    assert problem in records[1].problem


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(record(b"whole") + record(b"cut short")[:-6])
    with pytest.raises(PythonException, match="ends inside a gzip member"):
        warc.read_archives(spark, str(tmp_path)).collect()
    rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [(row.payload, bool(row.problem)) for row in rows] == [
        (b"whole", False),
        (None, True),
    ]
