"""Write ZIP-packaged web archives (WACZ) and read their records without extracting them.

Tasks access files through ``pyarrow.fs``, so any filesystem it supports can be used: S3, GCS, HDFS or a
mounted shared disk.
"""

from saldo.llm.warc.reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from saldo.llm.warc.writer import write_packages

__all__ = [
    "list_packages",
    "read_index",
    "read_records",
    "resolve_revisits",
    "write_packages",
]
