import gzip
import hashlib
import io
import json
import shutil
import zipfile
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from saldo.llm.queries import archived_pages
from saldo.llm.warc import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from saldo.llm.warc.walk import scan_records
from saldo.llm.warc.writer import page_id_of
from saldo.llm.warc.zip_directory import CorruptArchiveError, open_member, read_members
from saldo.sources.tables import local_table
from tests.helpers import assert_same_rows, assert_same_table, run_reference_query
from tests.llm.corpus import records, with_clashing_columns


def pages(spark, rows):
    return local_table(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def read_all_records(spark, package_dir):
    return read_records(read_index(list_packages(spark, str(package_dir))))


def build_uncompressed_record(payload: bytes, *headers: str) -> bytes:
    header_block = "\r\n".join(
        ["WARC/1.0", "warc-type: resource", *headers, f"Content-Length: {len(payload)}"]
    )
    return header_block.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def build_cdxj_index(filename: str, raw_records: list[bytes]) -> bytes:
    byte_ranges = (
        (sum(map(len, raw_records[:n])), len(record))
        for n, record in enumerate(raw_records)
    )
    entries = (
        {
            "url": f"u{offset}",
            "filename": filename,
            "offset": str(offset),
            "length": length,
        }
        for offset, length in byte_ranges
    )
    return "".join(
        f"key 20200101000000 {json.dumps(entry)}\n" for entry in entries
    ).encode()


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_same_table(
        archived_pages(spark, sample_dir),
        run_reference_query(sample_dir, "archived_pages"),
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "a": b"first" * 9,
        "é/b": bytes(range(256)) * 20_000,
        "empty": b"",
        "c": b"last",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = (
            b"a comment with PK\x05\x06 and enough bytes after it to pass for a record"
        )
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "/" in name else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    reader = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: open_member(reader, member).read()
        for member in read_members(reader)
    } == contents
    for truncated_length in (0, 5, len(buffer.getvalue()) - 3):
        with pytest.raises(CorruptArchiveError):
            read_members(pa.BufferReader(buffer.getvalue()[:truncated_length]))


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, as_if_huge, min_bytes
):
    edge_case_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    long_html = "<p>long</p>" * 500_000
    rows = [
        (-1, "http://a/ b\r\nX: y", edge_case_html),
        (1, None, None),
        (2, "", ""),
        (3, "u", long_html),
        (3, "u", long_html),
    ]
    rows += [
        (None, "u", edge_case_html),
        *((n, f"http://hot/{n}", "<p>hot</p>") for n in range(10, 200)),
    ]
    package_dir = tmp_path / "with space"
    pages_df = with_clashing_columns(pages(spark, rows), "payload", "page")
    packages = records(
        write_packages(pages_df, str(package_dir), min_bytes, package_records=10)
    )
    assert (
        sum(row["records"] for row in packages) == len(rows)
        and max(row["records"] for row in packages) <= 10
    )

    records_df = read_all_records(spark, package_dir).selectExpr(
        *map(page_id_of, ["record_id", "refers_to"]), "payload_bytes", "payload"
    )
    stored_pages = [
        (-1, edge_case_html),
        (1, ""),
        (3, long_html),
        (3, long_html),
        (10, "<p>hot</p>"),
        *([(2, "")] if min_bytes else []),
    ]
    revisits = [
        (None, -1, len(edge_case_html.encode())),
        *((n, 10, 10) for n in range(11, 200)),
    ]
    revisits += [] if min_bytes else [(2, 1, 0)]
    expected = [
        (page_id, None, len(html.encode()), html.encode())
        for page_id, html in stored_pages
    ] + [(*r, None) for r in revisits]
    assert_same_rows(records_df, expected)
    resolved_df = resolve_revisits(read_all_records(spark, package_dir)).selectExpr(
        page_id_of("record_id"), "payload"
    )
    assert_same_rows(
        resolved_df, [(page_id, (html or "").encode()) for page_id, _, html in rows]
    )


def test_package_is_readable_by_standard_tools_and_unlisted_packages_are_ignored(
    spark, tmp_path
):
    pages_df = pages(spark, [(1, "https://www.example.org/a?b", "<p>one</p>")])
    write_packages(pages_df, str(tmp_path))
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        assert gzip.decompress(archive.read("archive/data.warc.gz")).endswith(
            b"\r\n\r\n<p>one</p>\r\n\r\n"
        )
        assert archive.read("indexes/index.cdxj").startswith(b"org,example)/a?b 20")
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == "sha256:"
                + hashlib.sha256(archive.read(resource["path"])).hexdigest()
            )

    shutil.copy(path, tmp_path / "left-by-a-lost-executor.wacz")
    assert read_all_records(spark, tmp_path).count() == 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_packages(pages_df, str(tmp_path))


def test_reads_third_party_packages_with_multiple_archives_and_compressed_indexes(
    spark, tmp_path
):
    uncompressed = [
        build_uncompressed_record(b"one"),
        build_uncompressed_record(b"two"),
    ]
    compressed = [gzip.compress(build_uncompressed_record(b"three"))]
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as archive:
        archive.writestr(
            "indexes/a.cdxj",
            b"!meta 0 {}\n" + build_cdxj_index("a.warc", uncompressed),
            zipfile.ZIP_DEFLATED,
        )
        archive.writestr(
            "indexes/b.cdx.gz", gzip.compress(build_cdxj_index("b.warc.gz", compressed))
        )
        archive.writestr("archive/a.warc", b"".join(uncompressed))
        archive.writestr("archive/b.warc.gz", b"".join(compressed))
    index_df = read_index(list_packages(spark, str(tmp_path)))
    assert_same_rows(
        read_records(index_df, split_bytes=10).select("payload"),
        [(b"one",), (b"two",), (b"three",)],
    )
    assert_same_rows(
        read_records(index_df.filter("url <> 'u0'")).select("payload"), [(b"two",)]
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_scan_returns_byte_range_of_every_record(pack):
    payloads = [
        b"",
        build_uncompressed_record(b"a record in a payload"),
        Random(0).randbytes(300_000),
        bytes(3_000_000),
        b"last",
    ]
    raw_records = [pack(build_uncompressed_record(payload)) for payload in payloads]
    archive = b"".join(raw_records)
    assert [
        archive[offset : offset + length]
        for offset, length, _ in scan_records(io.BytesIO(archive))
    ] == raw_records
    # Intentionally corrupt archives: truncated, with trailing garbage, and gzipped as a whole instead of per record.
    for corrupt_archive in (
        archive[:-6],
        archive + b"junk",
        gzip.compress(
            build_uncompressed_record(b"a") + build_uncompressed_record(b"b")
        ),
    ):
        with pytest.raises(CorruptArchiveError):
            list(scan_records(io.BytesIO(corrupt_archive)))


def test_falls_back_to_scan_when_index_is_missing_or_corrupt(spark, tmp_path):
    record_with_metadata = build_uncompressed_record(
        b"two", "WARC-Target-URI: <http://a/>", "WARC-Date: 2020-01-02T03:04:05.678Z"
    )
    with zipfile.ZipFile(tmp_path / "partly-indexed.wacz", "w") as archive:
        archive.writestr("indexes/a.cdx.gz", b"\x1f\x8b corrupted on purpose")
        archive.writestr(
            "indexes/b.cdxj",
            build_cdxj_index("b.warc", [build_uncompressed_record(b"one")]),
        )
        archive.writestr(
            "archive/a.warc.gz",
            gzip.compress(record_with_metadata)
            + gzip.compress(build_uncompressed_record(b"three")),
        )
        archive.writestr("archive/b.warc", build_uncompressed_record(b"one"))
    with zipfile.ZipFile(tmp_path / "bare.wacz", "w") as archive:
        archive.writestr("archive/a.warc", build_uncompressed_record(b"four") + b"junk")
    index_df = read_index(list_packages(spark, str(tmp_path)))
    assert_same_rows(
        index_df.filter("url = 'http://a/'").select("timestamp"), [("20200102030405",)]
    )
    expected = [(payload, False) for payload in (b"one", b"two", b"three", b"four")] + [
        (None, True)
    ] * 2
    assert_same_rows(
        read_records(index_df).selectExpr("payload", "error IS NOT NULL"), expected
    )


def test_reports_corruption_without_dropping_valid_records(spark, tmp_path):
    # These records and files are intentionally corrupt.
    raw_records = [
        build_uncompressed_record(b"good"),
        build_uncompressed_record(b"altered", "WARC-Payload-Digest: sha1:" + "A" * 32),
        b"\x1f\x8bjunk",
    ]
    with zipfile.ZipFile(tmp_path / "damaged.wacz", "w") as archive:
        archive.writestr("archive/a.warc", b"".join(raw_records))
        archive.writestr(
            "indexes/index.cdxj",
            build_cdxj_index("a.warc", [*raw_records, b"beyond the end"])
            + b"not json\n",
        )
    (tmp_path / "no-zip.wacz").write_bytes(b"hello")
    zipfile.ZipFile(tmp_path / "no-index.wacz", "w").close()
    rows = records(read_all_records(spark, tmp_path))
    assert [row["payload"] for row in rows if not row["error"]] == [b"good"]
    assert len({row["error"] for row in rows if row["error"]}) == 6


def test_empty_input_writes_no_packages(spark, tmp_path):
    assert (
        write_packages(pages(spark, []), str(tmp_path)).count()
        == read_all_records(spark, tmp_path).count()
        == 0
    )
