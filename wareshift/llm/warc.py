"""Web archives: writing WARC files, normalising their compression and reading them back.

A WARC file compressed as one gzip stream can only be read from its start. The
normaliser inflates such a file once, writes each record as a gzip member of its
own and puts an index of offsets beside the file, after which any record can be
read alone. Tasks write under names of their own and report them; files of
failed attempts are never looked at.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.llm.common import stored
from wareshift.session import new_work_dir

RECORD = "<urn:page:{}>"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Bytes moved at a time.
PIECE = 1 << 20


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI names, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _base32(hexadecimal: str) -> str:
    return base64.b32encode(bytes.fromhex(hexadecimal)).decode()


def record_bytes(page: str | None, url: str | None, payload: bytes, digest: str, length: int, original: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page ``original`` without the payload."""
    named = lambda value: RECORD.format("" if value is None else "=" + quote(value, safe=""))
    block = b"" if original is not None else HTTP_HEADER + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": named(page),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        # An extension: a revisit has no payload to measure.
        "WARC-Payload-Length": str(length),
        "WARC-Refers-To": None if original is None else named(original),
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _read_headers(stream) -> tuple[bytes, dict[str, str]] | None:
    """A record's header as it stands and by name, or None at the end of the stream."""
    raw = stream.readline()
    if not raw:
        return None
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        headers[name] = value.strip()
        raw += line
    return raw + line, headers


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """(path) of a WARC file per partition of ``records`` (page, url, payload, digest, length, original), each one gzip stream."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _file_system(folder)
        store.create_dir(base, recursive=True)
        path = None
        for batch in batches:
            if path is None and len(batch):
                path = f"{folder}/whole-{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(_file_system(path)[1], compression=None)
                packed = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0)
            for r in batch.itertuples(index=False):
                packed.write(record_bytes(r.page, r.url, r.payload, _base32(r.digest), r.length, r.original, date))
        if path:
            packed.close()
            out.close()
            yield pd.DataFrame({"path": [path]})

    return records.mapInPandas(write, "path string")


def normalise(source: str, target: str) -> str:
    """Rewrites one archive with a gzip member per record and an index beside it; returns the index's path.

    The source is inflated once, piece by piece. Each line of the index holds a
    record's offset and length in the new file.
    """
    store, path = _file_system(source)
    new_store, new_path = _file_system(target)
    index = []
    with store.open_input_stream(path, compression=None, buffer_size=PIECE) as packed, new_store.open_output_stream(new_path, compression=None) as out:
        stream = gzip.GzipFile(fileobj=packed, mode="rb")
        while (found := _read_headers(stream)) is not None:
            raw, headers = found
            start, left = out.tell(), int(headers["Content-Length"]) + 4
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
                member.write(raw)
                while left:
                    piece = stream.read(min(left, PIECE))
                    if not piece:
                        raise ValueError(f"{source} ends inside a record")
                    member.write(piece)
                    left -= len(piece)
            index.append((start, out.tell() - start))
    with new_store.open_output_stream(f"{new_path}.index", compression=None) as out:
        out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
    return f"{target}.index"


def normalised(archives: DataFrame, folder: str) -> DataFrame:
    """(path) of the normalised form of each archive in ``archives`` (path)."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _file_system(folder)
        store.create_dir(base, recursive=True)
        for batch in batches:
            for path in batch["path"]:
                target = f"{folder}/records-{uuid.uuid4().hex}.warc.gz"
                normalise(path, target)
                yield pd.DataFrame({"path": [target]})

    return archives.mapInPandas(rewrite, "path string")


def _spread(archives: DataFrame) -> DataFrame:
    """A task for each archive; left alone, Spark would put the short list of paths into one."""
    return archives.repartition(max(1, archives.count()))


def _page(value: str | None) -> str | None:
    if value is None:
        return None
    name = value.removeprefix("<urn:page:").removesuffix(">")
    return unquote(name[1:]) if name else None


def read_record(member: bytes) -> dict:
    """A record's page, type and payload facts from its gzip member; a response's digest is checked against its payload."""
    content = gzip.decompress(member)
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest, length = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(headers["WARC-Payload-Length"])
    if headers["WARC-Type"] == "response":
        payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
        if _base32(hashlib.sha1(payload).hexdigest()) != digest or len(payload) != length:
            raise ValueError(f"record {headers['WARC-Record-ID']} doesn't hold the payload it names")
    return {
        "page": _page(headers["WARC-Record-ID"]),
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": _page(headers.get("WARC-Refers-To")),
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised ``archives`` (path), each record read alone at the offset its index gives."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["path"]:
                store, path = _file_system(archive)
                with store.open_input_stream(f"{path}.index", compression=None) as file:
                    index = [json.loads(line) for line in file.read().splitlines()]
                with store.open_input_file(path) as file:
                    for at in range(0, len(index), 1000):
                        yield pd.DataFrame([read_record(file.read_at(length, start)) for start, length in index[at : at + 1000]])

    return archives.mapInPandas(read, "page string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archived_pages(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Writes every page to web archives, normalises them and reads the records back; one row per page.

    Of pages with equal payloads (of ``least_bytes`` or more) the one with the
    largest id is a response and the others are revisits that refer to it.
    ``date`` goes into all records, as pages carry no time. The archives stay in
    the session's shared work folder, which the tasks must reach by a path or a
    URI that pyarrow opens. Defined results: a NULL payload counts as empty; a
    NULL id stays NULL and is a response only if no equal page has an id;
    repeated rows each get a record; an empty table gives an empty result.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    records = pages.select(F.col(id_column).cast("string").alias("page"), F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha1("payload")).withColumn("length", F.octet_length("payload").cast("long"))
    groups = records.where(F.col("length") >= least_bytes).groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1").select("digest", "last"), "repeated-pages")
    original = F.when(~F.col("last").eqNullSafe(F.col("id")), F.col("last").cast("string"))
    records = records.join(repeated, "digest", "left").select("page", "url", "digest", "length", original.alias("original"), F.when(original.isNull(), F.col("payload")).alias("payload"))
    folder = new_work_dir(pages.sparkSession, "archives")
    whole = stored(write_archives(records, folder, date), "archives")
    single = stored(normalised(_spread(whole), folder), "archives")
    kind = pages.schema[id_column].dataType
    return read_archives(_spread(single)).select(
        F.col("page").cast(kind).alias(id_column), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
