"""SentencePiece models run by the ``tokenizers`` library, with parity against the original library.

A model file's pieces, scores and normaliser settings are read from its
protobuf and rebuilt as a ``tokenizers`` pipeline: normaliser, white-space
marker, unigram or BPE model with byte fallback, and the matching decoder.
Executors encode whole batches, several threads to a task.

A null or empty text encodes to no ids and decodes to an empty text. Repeated
rows give equal ids. Only the text column is read.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKER = "▁"
RESULT = "ids array<int>, n_tokens long, round_trip boolean, parity boolean"
RESULT_ARROW = pa.struct({"ids": pa.list_(pa.int32()), "n_tokens": pa.int64(), "round_trip": pa.bool_(), "parity": pa.bool_()})
# Texts encoded by one library call; bounds the memory that a batch of long documents takes.
CALL_CHARS = 2_000_000
# Words kept per worker, about 20 MB: the first ones met, which hold the frequent ones.
MAX_WORDS = 100_000
LINE_WORDS = 1000
# Texts whose results leave a Python worker together.
PART_TEXTS = 200


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every pair of pieces that joins to a piece, best-scored result first."""
    ranked = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                ranked.append((-score, cut, left, right))
    return [(left, right) for _, _, left, right in sorted(ranked)]


def build_tokenizer(model: bytes):
    """A ``tokenizers.Tokenizer`` that encodes and decodes as the SentencePiece model does.

    Raises ValueError for word and character models, which have no counterpart.
    """
    from sentencepiece import sentencepiece_model_pb2 as pb
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    proto = pb.ModelProto.FromString(model)
    trainer, normalizer = proto.trainer_spec, proto.normalizer_spec
    kinds = pb.ModelProto.SentencePiece
    # Control, unknown and byte pieces are never made from text.
    written = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED, kinds.UNUSED)}
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)

    if trainer.model_type == trainer.BPE:
        model_ = models.BPE(
            vocab={p.piece: i for i, p in enumerate(proto.pieces)},
            merges=_merges(written),
            unk_token=proto.pieces[unknown].piece,
            fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )
    elif trainer.model_type == trainer.UNIGRAM:
        # Pieces that text can't produce keep their place with a score that no path can choose.
        never = -1e9
        vocab = [(p.piece, p.score if p.piece in written else never) for p in proto.pieces]
        model_ = models.Unigram(vocab, unk_id=unknown, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only BPE and unigram SentencePiece models are supported")

    tokenizer = Tokenizer(model_)
    steps = []
    if normalizer.precompiled_charsmap:
        steps.append(normalizers.Precompiled(normalizer.precompiled_charsmap))
    if normalizer.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ +| +$"), "")]
    if normalizer.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    plain = not (normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces)
    if plain and normalizer.add_dummy_prefix and not any(MARKER in piece.lstrip(MARKER) for piece in written):
        # No piece runs into the next word, so words can be encoded one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+"), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if normalizer.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip]
    )
    return tokenizer


class PieceCodec:
    """One model loaded in both libraries, with the words it has met.

    When no piece of the model spans two words, a text's ids are those of its
    words in turn, so frequent words are encoded, decoded and compared once and
    then looked up. Texts with runs of spaces go through the libraries whole.
    """

    def __init__(self, model: bytes, threads: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        from sentencepiece import SentencePieceProcessor

        self.threads = threads
        self.tokenizer = build_tokenizer(model)
        self.original = SentencePieceProcessor(model_proto=model)
        self.by_word = self.tokenizer.pre_tokenizer is not None
        self.words: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bool, bool]]:
        """Ids, whether they decode to the text, and whether SentencePiece gives the same ids."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        back = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        expected = self.original.encode(texts, num_threads=self.threads)
        for text, got, decoded, wanted in zip(texts, ids, back, expected, strict=True):
            yield np.array(got, dtype=np.int32), decoded == text, got == wanted

    def look_up(self, words: set[str]) -> dict[str, bytes]:
        """The ids of new words as packed integers, of those that pass both comparisons.

        Words are encoded in lines of many, which is much faster than one by one.
        """
        new = list(words - self.words.keys())
        lines = [new[i : i + LINE_WORDS] for i in range(0, len(new), LINE_WORDS)]
        texts = [" ".join(line) for line in lines]
        encodings = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        back = self.tokenizer.decode_batch([e.ids for e in encodings], skip_special_tokens=False)
        expected = self.original.encode(texts, num_threads=self.threads)
        found: dict[str, bytes] = {}
        for line, text, encoding, decoded, wanted in zip(lines, texts, encodings, back, expected, strict=True):
            if encoding.ids != wanted or decoded != text:
                continue
            packed = np.array(wanted, dtype=np.int32).tobytes()
            ends = 4 * np.searchsorted(encoding.word_ids, np.arange(len(line) + 1))
            found.update((word, packed[i:j]) for word, i, j in zip(line, ends[:-1].tolist(), ends[1:].tolist(), strict=True))
        return found

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bool, bool]]:
        """What ``whole`` gives, through the words already met where that is the same."""
        for part in _calls(texts):
            split = [text.split(" ") if self.by_word and MARKER not in text else [""] for text in part]
            new = self.look_up(set().union(*split) - {""})
            self.words |= new
            packed = []
            for words in split:
                try:
                    packed.append(b"".join(map(self.words.__getitem__, words)))
                except KeyError:
                    packed.append(None)
            if len(self.words) > MAX_WORDS:
                for word in new:
                    del self.words[word]
            whole = self.whole([text for text, ids in zip(part, packed, strict=True) if ids is None])
            for ids in packed:
                yield next(whole) if ids is None else (np.frombuffer(ids, dtype=np.int32), True, True)

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(list(ids), skip_special_tokens=False)


@lru_cache(maxsize=2)
def codec(model: bytes, threads: int = 1) -> PieceCodec:
    """The model's codec, loaded once in each Python worker."""
    return PieceCodec(model, threads)


def _calls(texts: list[str]) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars >= CALL_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def give_back_memory() -> None:
    """Return what the libraries have freed to the system; an idle worker would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def encoded_parts(pieces: PieceCodec, batch: pa.Array) -> Iterator[pa.Array]:
    """Results for a batch of texts, a few texts at a time.

    Neither the batch's texts, at up to four bytes a character in Python, nor their ids are ever held together.
    """
    for start in range(0, len(batch), PART_TEXTS):
        texts = [text or "" for text in batch.slice(start, PART_TEXTS).to_pylist()]
        yield pa.array([(ids, len(ids), same, parity) for ids, same, parity in pieces.encode(texts)], RESULT_ARROW)
        give_back_memory()


def encoded(text: Column | str, model_path: str, threads: int = 2) -> Column:
    """Struct of ``ids``, ``n_tokens``, ``round_trip`` and ``parity`` for each text.

    ``model_path`` is read where the job is built and its bytes travel with the
    function, so executors need no copy of the file. ``threads`` should not
    exceed the cores of a task.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from encoded_parts(codec(model, threads), batch)

    return F.arrow_udf(encode, RESULT).asNondeterministic()(text)

