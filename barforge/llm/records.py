"""Token ids as length-delimited binary records with a separate offset index.

A record is ``length | check(length) | payload | check(payload) | newline``: the length
of the payload as 8 bytes, checks of 4 bytes, all little-endian. The payload is the
document id (8 bytes) and its token ids, 2 bytes each if the vocabulary has at most
65,536 entries, else 4. A check is the CRC-32 rotated right by 15 bits plus a constant,
so that a checksum of data that itself holds checksums stays sound.

Files hold whole records in ascending document order, and their names sort the same way.
The index is a Parquet table with one row per record: ``doc_id, file, offset, length``, its
``n_tokens``, the ``tokens_before`` it in the file and the CRC-32 of its ids. It is made by
reading the finished files back and checking every record, and lets a training job read
documents in any shuffled order.

Defined results: a null or empty text gives a record that holds the end token alone;
documents with equal ids keep a record each; a damaged record fails the read.
"""

import struct
import unicodedata
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.batches import pieces, prepare
from barforge.llm.bpe import byte_symbols, default_tokenizer
from barforge.session import work_dir
from barforge.sources.tables import read_table

FILE_BYTES = 24_000_000
REMEMBERED_WORDS = 400_000
#: Punctuation that never joins the letters before it; the apostrophe may.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
CONSTANT = 0xA282EAD8
HEAD, TAIL = 12, 5


def masked_check(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + CONSTANT) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"%b%b%b%b\n" % (
        length, struct.pack("<I", masked_check(length)), payload, struct.pack("<I", masked_check(payload))
    )


def unframe(data: bytes, offset: int) -> tuple[bytes, int]:
    """The payload of the record at ``offset`` and the offset of the next one."""
    length = data[offset:offset + 8]
    start = offset + HEAD
    end = start + int.from_bytes(length, "little")
    payload = data[start:end]
    if data[offset + 8:start] != struct.pack("<I", masked_check(length)):
        raise ValueError(f"damaged length at byte {offset}")
    if data[end:end + TAIL] != struct.pack("<I", masked_check(payload)) + b"\n":
        raise ValueError(f"damaged record at byte {offset}")
    return payload, end + TAIL


class WordMemory(dict):
    """Ids of the words between blanks, encoded by the ``tokenizers`` library when first seen.

    Tokenizers with a word-end suffix never join text across white space, so a text's ids
    are those of its words. Words of letters alone are never split, so they go straight to
    the library's model; punctuation behind one is a word of its own. All others take the
    library's whole path.
    """

    def __init__(self, spec: str, id_type: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        if not self.tokenizer.model.end_of_word_suffix:
            raise ValueError("a tokenizer with a word-end suffix is needed")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.code = {"<u2": "H", "<u4": "I"}[id_type]
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(MARKS)
        if not core.isalpha() or "İ" in core or "Σ" in core:
            found = self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif len(core) < len(word):
            found = self[core] + self[word[len(core):]]
        else:
            mapped = word.lower()
            if not word.isascii():
                mapped = "".join([self.symbols[b] for b in unicodedata.normalize("NFC", mapped).encode()])
            found = self.pack([token.id for token in self.model.tokenize(mapped)])
        self[word] = found
        return found

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if not ("<|" in text or "Σ" in text or "İ" in text):  # lower case depends on what is around these
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@dataclass(frozen=True)
class TokenFiles:
    """Where the records and their index lie, and how ids are stored."""

    records: str
    index: str
    id_type: str


_MEMORIES: dict[int, WordMemory] = {}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_token: int) -> TokenFiles:
    """Encode ``doc_id, text`` rows into record files below ``folder`` and index them."""
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    id_type = "<u2" if Tokenizer.from_str(spec).get_vocab_size() <= 1 << 16 else "<u4"
    end = np.array([end_token], id_type).tobytes()
    mark = zlib.crc32(spec.encode())

    def encode(batches):
        if mark not in _MEMORIES:
            _MEMORIES[mark] = WordMemory(spec, id_type)
        memory = _MEMORIES[mark]
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            for piece in pieces(batch.column("text").to_pylist()):
                own = ids[at:at + len(piece)]
                at += len(piece)
                rows = [frame(struct.pack("<q", k) + memory.encode(text) + end)[:-1] for k, text in zip(own, piece)]
                yield pa.RecordBatch.from_pydict({"record": pa.array(rows, pa.binary())})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id")
    records = ordered.sortWithinPartitions("doc_id").mapInArrow(encode, "record binary")
    # The text writer puts out the bytes of a string column as they are, and ends each with a newline.
    records.select(F.col("record").cast("string").alias("value")).write.text(f"{folder}/records")
    files = TokenFiles(f"{folder}/records", f"{folder}/index", id_type)
    _scan(spark, files).write.parquet(files.index)
    return files


def _scan(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """All records in file order, checked: their place, tokens before them in the file, and
    the CRC-32 of their ids as 32-bit integers."""
    prepare(spark)

    def parse(batches):
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                data, offset, before = data.as_py(), 0, 0
                rows = []
                while offset < len(data):
                    payload, following = unframe(data, offset)
                    ids = np.frombuffer(payload, files.id_type, offset=8)
                    crc = zlib.crc32(ids.astype("<u4").tobytes())
                    rows.append((struct.unpack_from("<q", payload)[0], offset, following - offset, len(ids), before, crc))
                    before += len(ids)
                    offset = following
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                    names = ["doc_id", "offset", "length", "n_tokens", "tokens_before", "ids_crc32"]
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows)), *columns], ["file", *names])

    contents = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(files.records)
    return contents.select("path", "content").mapInArrow(
        parse, "file string, doc_id long, offset long, length long, n_tokens long, tokens_before long, ids_crc32 long"
    )


def read_token_files(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """One row per record, as read back from the files into the index.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and
    ``ids_crc32``.
    """
    rows = spark.read.parquet(files.index)
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")  # names don't sort from 100,000 files on
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return rows.join(totals, "file").select("doc_id", (F.col("first") + F.col("tokens_before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document as token records, end token 1, and report what the files hold.

    Columns: ``doc_id, start, n_tokens, ids_crc32``.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "token-files")
    return read_token_files(spark, write_token_files(docs, folder, tokenizer or default_tokenizer(), end_token=1))
