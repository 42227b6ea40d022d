"""SentencePiece encoding and decoding with the tokenizers library.

``build_tokenizer`` reads a model's protobuf and rebuilds its parts: the
normaliser with the word marker, the pieces with their unigram scores or BPE
merges, and the byte fallback for unknown characters. The result is a string
that Spark sends to the tasks.

Where no piece of the model reaches across the start of a word and texts are not
normalised, each word (with the spaces before it) encodes the same way everywhere. A task then encodes only
the distinct words of an Arrow batch, with the library's threads, and puts the
texts together from them. Each of these words is also encoded by the
SentencePiece library and decoded again; the columns ``parity`` and
``lossless`` say whether that agreed for all words of a document, so a model
that is rebuilt wrongly cannot go unnoticed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from linkweave.llm.vocabulary import MARKER, parse_model, read_model

# Bounds on a task's memory: the words that one call of the library encodes, the size of the distinct
# words a task remembers (with ENTRY bytes for each one besides its characters and ids; text without
# spaces makes long ones), and the characters it encodes before it passes results on.
CALL_WORDS = 10_000
REMEMBERED_BYTES, ENTRY = 96 << 20, 160
SLICE_CHARS = 4_000_000
NEVER = -1e6  # score of pieces that stand for no text
# Threads of the library in each task; more than a task's share of the cores only cost memory.
THREADS = 2


def _merges(pieces: dict[str, tuple[int, float]]) -> list[tuple[str, str]]:
    """The BPE merges behind a vocabulary: every split of a piece into two others, best piece first."""
    found = []
    for piece, (_, score) in pieces.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in pieces and right in pieces:
                found.append((-score, len(piece), pieces[left][0], pieces[right][0], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: bytes) -> str:
    """The tokenizers library's JSON form of a SentencePiece model (unigram or BPE)."""
    parsed = parse_model(model)
    kinds = model_pb2.ModelProto.SentencePiece
    spec, trainer = parsed.normalizer_spec, parsed.trainer_spec
    unknown = next(i for i, p in enumerate(parsed.pieces) if p.type == kinds.UNKNOWN)
    if trainer.model_type == model_pb2.TrainerSpec.UNIGRAM:
        # Control and byte pieces keep their ids, but no text is ever cheapest to spell with them.
        matched = (kinds.NORMAL, kinds.USER_DEFINED)
        scores = [(p.piece, p.score if p.type in matched else NEVER) for p in parsed.pieces]
        core = models.Unigram(scores, unknown, trainer.byte_fallback)
    elif trainer.model_type == model_pb2.TrainerSpec.BPE:
        normal = {p.piece: (i, p.score) for i, p in enumerate(parsed.pieces) if p.type == kinds.NORMAL}
        core = models.BPE(
            {p.piece: i for i, p in enumerate(parsed.pieces)},
            _merges(normal),
            unk_token=parsed.pieces[unknown].piece,
            fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if spec.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])
    )
    own = [AddedToken(p.piece, normalized=False) for p in parsed.pieces if p.type == kinds.USER_DEFINED]
    tokenizer.add_tokens(own)
    return tokenizer.to_str()


def word_pattern(model: bytes) -> re.Pattern:
    """A pattern that cuts a text, with a space put before it, into parts that encode independently.

    Longer runs of spaces than the longest piece of spaces are filled from the
    left. A model that has pieces that span words or normalises texts leaves each text whole.
    """
    parsed = parse_model(model)
    spec, pieces = parsed.normalizer_spec, [p.piece for p in parsed.pieces]
    normalises = spec.remove_extra_whitespaces or spec.precompiled_charsmap or not spec.add_dummy_prefix
    if normalises or any(MARKER in p.lstrip(MARKER) for p in pieces):
        return re.compile(".+", re.DOTALL)
    spaces = max((len(p) for p in pieces if not p.strip(MARKER)), default=1)
    return re.compile(f" {{{spaces}}}(?= )| *[^ ]+| +")


class Codec:
    """Encodes texts through their distinct words and checks each word."""

    def __init__(self, built: str, model: bytes):
        self.tokenizer = Tokenizer.from_str(built)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words = word_pattern(model)
        self.table: dict[str, bytes] = {}  # the ids of each word met so far, as 32-bit integers
        self.held = 0
        self.differing: set[str] = set()
        self.lossy: set[str] = set()

    def split(self, text: str | None) -> list[str]:
        # The marker character stands for a space, as in the vocabulary.
        return self.words.findall(" " + text.replace(MARKER, " ")) if text else []

    def encode_words(self, words: list[str]) -> tuple[list[list[int]], list[bool], list[bool]]:
        """The ids of each word, whether the reference agrees, and whether they decode to it."""
        plain = [w[1:] for w in words]  # encoding puts the first space back
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(plain, add_special_tokens=False)]
        # An empty text has no tokens, so a lone space is looked up as a piece.
        ids = [i or [self.tokenizer.token_to_id(MARKER)] for i in ids]
        expected = [e or [self.reference.piece_to_id(MARKER)] for e in self.reference.encode(plain, num_threads=1)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return ids, [a == b for a, b in zip(ids, expected)], [a == b for a, b in zip(decoded, plain)]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, bool, bool]]:
        """``(ids, parity, lossless)`` for each text."""
        if self.held > REMEMBERED_BYTES:
            self.table, self.held, self.differing, self.lossy = {}, 0, set(), set()
        distinct: set[str] = set()
        for text in texts:
            distinct.update(self.split(text))
        new = iter(distinct.difference(self.table))
        while words := list(islice(new, CALL_WORDS)):
            ids, same, whole = self.encode_words(words)
            self.table.update((w, np.array(i, np.int32).tobytes()) for w, i in zip(words, ids))
            self.held += sum(ENTRY + 2 * len(w) + 4 * len(i) for w, i in zip(words, ids))
            self.differing.update(w for w, ok in zip(words, same) if not ok)
            self.lossy.update(w for w, ok in zip(words, whole) if not ok)
        for text in texts:
            words = self.split(text)
            yield (
                np.frombuffer(b"".join(map(self.table.__getitem__, words)), np.int32),
                self.differing.isdisjoint(words),
                self.lossy.isdisjoint(words) and MARKER not in (text or ""),
            )


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` (id, text) with about ``SLICE_CHARS`` bytes of text, each text whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[1]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_CHARS, side="right")))
        yield batch.slice(start, end - start)
        start = end


def encode_documents(
    docs: DataFrame, model: bytes | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``ids``, ``n_tokens``, ``parity`` and ``lossless`` for each document.

    ``parity`` compares the ids with the SentencePiece library's and
    ``lossless`` the decoded ids with the text (a text that holds the word
    marker itself decodes to a space there). A null text counts as empty.
    """
    model = read_model() if model is None else model
    built = build_tokenizer(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        codec = Codec(built, model)
        for part in chain.from_iterable(map(slices, batches)):
            ids, parity, lossless = zip(*codec.encode(part[1].to_pylist()))
            columns = [
                part[0],
                pa.array(ids, pa.list_(pa.int32())),
                pa.array(map(len, ids), pa.int32()),
                pa.array(parity, pa.bool_()),
                pa.array(lossless, pa.bool_()),
            ]
            yield pa.record_batch(columns, [id_col, "ids", "n_tokens", "parity", "lossless"])

    schema = T.StructType(
        [
            docs.select(id_col).schema[0],
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("n_tokens", T.IntegerType()),
            T.StructField("parity", T.BooleanType()),
            T.StructField("lossless", T.BooleanType()),
        ]
    )
    return docs.select(id_col, text_col).mapInArrow(encoded, schema)


def decode_documents(encoded: DataFrame, model: bytes | None = None, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a ``decoded`` text for its token ids; null ids give a null text."""
    built = build_tokenizer(read_model() if model is None else model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(built)
        for batch in batches:
            yield pa.array([None if ids is None else tokenizer.decode(ids) for ids in batch.to_pylist()], pa.string())

    return encoded.withColumn("decoded", decoded(ids_col))
