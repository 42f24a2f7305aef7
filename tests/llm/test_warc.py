import base64
import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from courtcast.llm import warc, warc_format
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, make_df

CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


def make_pages_df(spark, rows):
    return make_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    )


def segments(name, body, **extra_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
        "WARC-Target-URI": name,
        "Content-Type": "application/http; msgtype=response",
    }
    return list(
        warc_format.serialise_record(
            headers | extra_headers, CHUNKED_HTTP_HEADER + body, 30
        )
    )


def test_round_trip_with_segments_across_files(spark, tmp_path):
    # Synthetic page whose content mimics WARC record and HTTP chunk framing.
    framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00"
    htmls = [
        None,
        "",
        framing,
        "<p>é😀</p>",
        prose(1, 20_000),
        prose(1, 20_000),
        "<p>é😀</p>",
    ]
    rows = [
        (i, f"http://example.com/ä {i}\r\nX: y", html) for i, html in enumerate(htmls)
    ]
    rows += [rows[4], rows[6], (None, None, framing)]
    layout = warc.ArchiveLayout(chunk_bytes=7, segment_bytes=999, records_per_file=40)
    warc.write_archives(
        add_conflicting_columns(make_pages_df(spark, rows)),
        str(tmp_path / "out"),
        layout,
    )

    files = list((tmp_path / "out").glob("part-*"))
    assert len(files) > 8
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "out")), "payload"
    )
    revisit_targets = {1: 0, 5: 4, 6: 3}

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in revisit_targets else "response"
        encoded_url = f"http://example.com/%C3%A4%20{page_id}%0D%0AX:%20y"
        url = "about:blank" if page_id is None else encoded_url
        return (
            page_id,
            record_type,
            revisit_targets.get(page_id),
            payload,
            digest,
            url,
            None,
        )

    columns = "page_id record_type refers_to payload payload_digest url error".split()
    assert_same_rows(
        records_df.select(columns).collect(), [make_expected_row(*row) for row in rows]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    records = collect_by_key(
        warc.read_archives(spark, str(tmp_path / "out")), "page_id"
    )
    assert [
        page_id for page_id, row in records.items() if row.record_type == "revisit"
    ] == [4]


def test_segments_are_reassembled_in_order_and_validated(spark, tmp_path):
    # Synthetic records: one valid, the rest deliberately corrupted.
    body = b"5;note=1\r\nHello\r\nA\r\n, segments\r\n0\r\nExpires: never\r\n\r\n"
    valid, missing_middle, missing_first, bad_length = (
        segments(n, body) for n in ("sound", "gap", "headless", "short")
    )
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 9")
    bad_digest = segments("forged", body, **{"WARC-Payload-Digest": "sha1:" + "A" * 32})
    corrupt = [
        *missing_middle[:1],
        *missing_middle[2:],
        *missing_first[1:],
        *bad_length,
        *bad_digest,
        *segments("framing", b"9\r\nab"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*valid[:0:-1], *corrupt, valid[1][:-9]])
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, valid[:2])))

    records = collect_by_key(warc.read_archives(spark, str(tmp_path)), "url")
    assert records.pop("sound").payload == b"Hello, segments"
    expected_errors = {
        "gap": "missing",
        "headless": "missing",
        "short": "instead of",
        "forged": "digest",
        "framing": "chunk",
        None: "ends inside a record",
    }
    assert records.keys() == expected_errors.keys()
    assert all(
        expected_errors[url] in row.error and row.payload is None
        for url, row in records.items()
    )


def test_empty_table(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path / "out"))
    assert warc.read_archives(spark, str(tmp_path / "out")).count() == 0


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, size):
    encoded = warc_format.encode_chunked(payload, size)
    assert warc_format.decode_chunked(encoded) == payload
    with pytest.raises(warc_format.CorruptRecordError):
        warc_format.decode_chunked(encoded[:-5])
