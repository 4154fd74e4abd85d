"""Write pages as WACZ packages with deduplicated payloads."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from saldo.functions.columns import named_columns
from saldo.llm.documents import document_key, limit_arrow_batches
from saldo.llm.groups import add_salt, aggregate_salted_groups, join_group_values
from saldo.llm.warc.records import serialize_record, payload_digest
from saldo.llm.warc.storage import MANIFEST, resolve_filesystem
from saldo.sources import files

_ID_PREFIX = "urn:page:"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20<>\x7f]+")
_URL_PARTS = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#:]*)(.*)")


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 30,
    package_records: int = 200_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each package's ``path`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the smallest id (nulls last) becomes a response record and the rest become
    revisit records. Fully duplicate rows produce identical records. A null or empty URL is written as ``about:blank``.

    Each task attempt writes its own files, and only files listed in the folder's manifest are committed, so
    executor loss cannot duplicate records. The write fails if the folder already has a manifest.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    folder = files.qualify_path(spark, folder)
    rows = pages.select(
        *named_columns(
            page=f"struct({document_key('url', 'html', id_column='page_id')} AS key, url)",
            payload="CAST(coalesce(html, '') AS BINARY)",
        )
    )
    # Records carry a SHA-1 payload digest, but SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    rows = add_salt(
        rows.selectExpr("*", "unhex(sha2(payload, 256)) AS content"), "page.key"
    )
    eligible = rows.filter(f"length(payload) >= {min_revisit_bytes}")
    duplicates = aggregate_salted_groups(
        eligible, ["content"], first="min(page)", pages="count(*)"
    ).filter("pages > 1")
    records = join_group_values(rows, duplicates, ["content"]).select(
        *named_columns(
            record_id=_record_id("page.key"),
            url="page.url",
            payload="payload",
            original_id=f"IF(first < page, {_record_id('first.key')}, NULL)",
            original_url="first.url",
        )
    )
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    write = partial(
        _write_partition, folder, captured_at_utc, package_bytes, package_records
    )
    records.mapInArrow(write, "path string, records bigint").write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def page_id_of(record_id: str) -> str:
    """Return a SQL expression that extracts the page id from a record id, or null if it has none."""
    return f"try_cast(regexp_extract({record_id}, '^{_ID_PREFIX}(-?[0-9]+):', 1) AS BIGINT)"


def _record_id(key: str) -> str:
    return f"concat('{_ID_PREFIX}', coalesce(STRING({key}.id), ''), ':', hex({key}.content))"


class _WaczWriter:
    """Writer for a single WACZ package. ZIP members are stored uncompressed to allow random access."""

    def __init__(self, archive: zipfile.ZipFile, captured_at: datetime) -> None:
        self._archive = archive
        self._date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        self._timestamp = f"{captured_at:%Y%m%d%H%M%S}"
        self._resources = []
        self._index = []
        self._pages = []

    def write(
        self, pages: Iterator[dict[str, Any]], max_bytes: int, max_records: int
    ) -> int:
        """Consume pages until the package is full, finalize it and return the number of records written."""
        self._add("archive/data.warc.gz", self._records(pages, max_bytes, max_records))
        self._add("indexes/index.cdxj", sorted(self._index))
        self._add(
            "pages/pages.jsonl",
            [b'{"format": "json-pages-1.0", "id": "pages"}\n', *self._pages],
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": self._resources,
        }
        self._add("datapackage.json", [json.dumps(descriptor).encode()])
        return len(self._index)

    def _records(
        self, pages: Iterator[dict[str, Any]], max_bytes: int, max_records: int
    ) -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = _escape_url(page["url"])
            digest = payload_digest(page["payload"])
            original = page["original_id"] and (
                page["original_id"],
                _escape_url(page["original_url"]),
            )
            record = serialize_record(
                page["record_id"], url, self._date, page["payload"], digest, original
            )
            entry = {
                "url": url,
                "mime": "warc/revisit" if original else "text/html",
                "status": 200,
            }
            entry |= {
                "digest": f"sha1:{digest}",
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            self._index.append(
                f"{_surt_key(url)} {self._timestamp} {json.dumps(entry)}\n".encode()
            )
            self._pages.append(
                f"{json.dumps({'url': url, 'ts': self._date})}\n".encode()
            )
            yield record
            offset += len(record)
            if offset >= max_bytes or len(self._index) >= max_records:
                return

    def _add(self, path: str, chunks: Iterable[bytes]) -> None:
        digest, size = hashlib.sha256(), 0
        with self._archive.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
            for chunk in chunks:
                size += member.write(chunk)
                digest.update(chunk)
        name = path.rpartition("/")[2]
        self._resources.append(
            {
                "name": name,
                "path": path,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
        )


def _write_partition(
    folder: str,
    captured_at: datetime,
    max_bytes: int,
    max_records: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_filesystem(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{name}", None, 1 << 20
        ) as out, zipfile.ZipFile(out, "w") as archive:
            record_count = _WaczWriter(archive, captured_at).write(
                chain([first_page], pages), max_bytes, max_records
            )
        yield pa.record_batch(
            [[f"{folder}/{name}"], [record_count]], ["path", "records"]
        )


def _escape_url(url: str | None) -> str:
    """Percent-encode the characters in ``url`` that would terminate or corrupt a header line."""
    return _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _surt_key(url: str) -> str:
    """Return the lowercase SURT index key: the reversed host labels followed by the rest of the URL."""
    host, rest = _URL_PARTS.match(url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}"
