"""Exact tokenization that passes as little text as possible to the tokenizer library.

Two things are precomputed per tokenizer file: the byte pairs at which text can be split into
pre-tokens without changing its token ids, and the vocabulary strings that encode to one token.
Pre-tokens matching such a string skip BPE merging. The rest are merged once and cached per task.
"""

import json
import os
import re
import string
import sys
from array import array
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelflists.llm.arrays import ranges, sum_segments, segment_offsets, take_segments
from shelflists.llm.words import TokenizedWords, hash_strings, utf8_bytes

ID_BYTES = 4

# A task resets its pre-token cache once it exceeds this size.
_MEMO_BYTES = 32 << 20

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PARTS_PER_CALL = 64
_MAX_RANK_MERGER_CHARS = 4096
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UTF8_CONTINUATIONS = slice(0x80, 0xC0)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _build_byte_adjacency(strings: Iterable[str]) -> np.ndarray:
    """Build a 256x256 boolean matrix of the adjacent byte pairs that occur in the strings."""
    # 0xFF never occurs in valid UTF-8, so it is a safe separator.
    data = np.frombuffer(b"\xff".join(text.encode() for text in strings), np.uint8)
    adjacency = np.zeros((256, 256), bool)
    adjacency[data[:-1], data[1:]] = True
    return adjacency


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids as one flat array, and the length of each list."""
    ids, sizes = array("I"), array("i")
    for id_list in id_lists:
        ids.extend(id_list)
        sizes.append(len(id_list))
    return np.array(ids, np.uint32), np.array(sizes, np.int32)


def _all_characters() -> str:
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    return code_points.tobytes().decode("utf-32-le")


def _build_rank_encoder(tokenizer: Tokenizer, model: dict) -> Encoding | None:
    """Build a much faster tiktoken encoder ranked by token id, or None if not provably equivalent.

    If every token encodes to itself, two adjacent tokens can only form a token if they are its
    listed merge pair. If ids also follow merge order, both encoders pick the same merge each step.
    """
    vocabulary = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
    ids = [vocabulary.get(token) for token in merged]
    encoded = [
        [piece.id for piece in tokenizer.model.tokenize(token)] for token in merged
    ]
    if (
        not merged
        or model.get("ignore_merges")
        or encoded != [[i] for i in ids]
        or ids != sorted(ids)
    ):
        return None
    # Printable bytes map to themselves; the rest map in order to code points starting at 256.
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    char_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(alphabet)), start=256)
    )
    tokens = [*map(chr, alphabet), *merged]
    ranks = {
        token.translate(char_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return Encoding(
        "merger", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class _SentencePieceFile:
    """Backend for SentencePiece ``.model`` files. Merges never span two characters that are not
    adjacent in any vocabulary piece, so text can be split between them."""

    def __init__(self, content: bytes) -> None:
        self.processor = model = SentencePieceProcessor(model_proto=content)
        ids = list(range(model.get_piece_size()))
        is_special = np.any(
            [model.is_byte(ids), model.is_control(ids), model.is_unknown(ids)], axis=0
        )
        pieces = model.id_to_piece(np.flatnonzero(~is_special).tolist())
        self.strings = [piece.replace(_SPACE_MARK, " ") for piece in pieces]

        probe = f"  {_all_characters()}  "
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
        newline_is_boundary = not any("\n" in piece for piece in pieces)
        self.can_cut = (
            preserves_text and newline_is_boundary and any(model.is_byte(ids))
        )
        self.cuts = ~_build_byte_adjacency(self.strings) & self.can_cut
        self.cuts[:, _UTF8_CONTINUATIONS] = False

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's dummy prefix space to non-empty texts, if they can be split."""
        if not self.can_cut:
            return texts
        normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(normalized, 0, 0, " ")
        )

    def merge(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens. A leading newline never merges, so it isolates the dummy prefix."""
        prefix = "\n" if self.can_cut else ""
        prefix_len = len(self.processor.encode(prefix))
        prefixed = [prefix + part for part in parts.to_numpy(zero_copy_only=False)]
        return _flatten_token_ids(
            ids[prefix_len:] for ids in self.processor.encode(prefixed, num_threads=1)
        )


class _JsonTokenizer:
    """Backend for Hugging Face ``.json`` files. The byte-level pattern ends a pre-token where
    whitespace follows non-whitespace, and where punctuation follows a letter."""

    def __init__(self, content: bytes) -> None:
        self.content, self.loaded = content, None
        tokenizer = Tokenizer.from_buffer(content)
        ids = range(tokenizer.get_vocab_size())
        self.strings = [tokenizer.decode([i]) for i in ids]
        self.token_bytes = np.array([len(tokenizer.id_to_token(i) or "") for i in ids])

        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self.can_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and all(token["content"].isascii() for token in added_tokens)
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        )
        can_split = np.zeros((256, 256), bool)
        can_split[:, list(string.whitespace.encode())] = True
        can_split[
            [space.encode()[-1] for space in re.findall(r"\s", _all_characters())]
        ] = False
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        added_strings = [token["content"] for token in added_tokens]
        self.cuts = can_split & ~_build_byte_adjacency(added_strings) & self.can_cut
        self.merger = (
            _build_rank_encoder(tokenizer, config["model"]) if self.can_cut else None
        )
        # Bypass tiktoken for added tokens and for characters whose category may depend on a
        # library's Unicode version.
        self.delicate = re.compile(
            "|".join([*map(re.escape, added_strings), "[^\0-\u04ff]"])
        )

    def _ids(self, text: str) -> list[int]:
        if (
            self.merger
            and len(text) <= _MAX_RANK_MERGER_CHARS
            and not self.delicate.search(text)
        ):
            return self.merger.encode_ordinary(text)
        # The full tokenizer is large, so load it lazily in the tasks that need it.
        if self.loaded is None:
            self.loaded = Tokenizer.from_buffer(self.content)
            self.loaded.no_truncation()
            self.loaded.no_padding()
        return self.loaded.encode(text, add_special_tokens=False).ids

    def __getstate__(self) -> dict:
        return vars(self) | {"loaded": None, "strings": []}

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def merge(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, concatenating them at safe split points to reduce per-call overhead.

        The resulting ids are mapped back to their pre-tokens using each token's byte length.
        """
        data, sizes = utf8_bytes(parts)
        offsets = segment_offsets(sizes)[1:]
        starts_batch = ~self.cuts[data[offsets - 1], data[offsets]]
        starts_batch[::_PARTS_PER_CALL] = True
        spans = pairwise([0, *offsets[starts_batch].tolist(), len(data)])
        ids, n_ids = _flatten_token_ids(
            self._ids(str(data[start:end], "utf-8")) for start, end in spans
        )
        if len(n_ids) == len(parts):
            return ids, n_ids
        ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), np.cumsum(sizes), side="right"
        )
        return ids, np.diff(ends, prepend=0)


class _PreTokenCache:
    """Cache of token ids by pre-token. Backed by arrays, which use a quarter of a dict's memory."""

    def __init__(self) -> None:
        self.parts = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.edges = np.zeros(1, np.int32)
        self.hashes = np.zeros(0, np.uint64)
        self.entries = np.zeros(0, np.int32)

    @property
    def n_bytes(self) -> int:
        return sum(values.nbytes for values in vars(self).values())

    def find(self, parts: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the entry index of each pre-token, or -1 on a cache miss."""
        order = hashes.argsort()
        entries = np.empty(len(parts), np.int32)
        entries[order] = self.entries.take(
            np.searchsorted(self.hashes, hashes[order]), mode="clip"
        )
        return np.where(pc.equal(self.parts.take(entries), parts), entries, -1)

    def add(
        self, parts: pa.Array, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray
    ):
        """Insert pre-tokens into the cache and return their entry indices."""
        entries = len(self.parts) + np.arange(len(parts))
        self.parts = pa.concat_arrays([self.parts, parts])
        self.edges = np.append(
            self.edges, len(self.ids) + np.cumsum(sizes, dtype=np.int32)
        )
        self.ids = np.append(self.ids, ids)
        order = hashes.argsort()
        insert_positions = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, insert_positions, hashes[order])
        self.entries = np.insert(self.entries, insert_positions, entries[order])
        return entries

    def read(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries' token ids as one flat array, and the token count of each entry."""
        sizes = self.edges[entries + 1] - self.edges[entries]
        return self.ids[ranges(self.edges[entries], sizes)], sizes


class Encoder:
    """Produces the same ids as the tokenizer library, without BOS, EOS or other special tokens.

    Built on the driver and serialized to tasks with its precomputed tables. If the tokenizer's
    normalization means splitting is not provably safe, texts are passed to the library unsplit.
    """

    def __init__(self, path: str) -> None:
        backends = {".model": _SentencePieceFile, ".json": _JsonTokenizer}
        file = Path(path)
        if file.suffix not in backends:
            raise ValueError(f"a tokenizer file ends in .model or .json: {path}")
        self._library = backends[file.suffix](file.read_bytes())
        strings = pa.array([text for text in self._library.strings if text]).unique()
        ids, sizes = self._library.merge(strings)
        self.whole_tokens = strings.filter(sizes == 1)
        self._whole_ids = ids[segment_offsets(sizes)[sizes == 1]]
        self._memo: _PreTokenCache | None = None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        lengths, codes, distinct = self._pre_tokens(texts)
        return sum_segments(self._encode_distinct(distinct)[1][codes], lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the token count of each text."""
        lengths, codes, distinct = self._pre_tokens(texts)
        ids, sizes = self._encode_distinct(distinct)
        return take_segments(ids, sizes, codes), sum_segments(sizes[codes], lengths)

    def _encode_distinct(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and counts for pre-tokens, via a cache seeded with ``whole_tokens``."""
        if self._memo is None or self._memo.n_bytes > _MEMO_BYTES:
            self._memo, seed_tokens = _PreTokenCache(), self.whole_tokens
            self._memo.add(
                seed_tokens,
                hash_strings(seed_tokens),
                self._whole_ids,
                np.ones(len(seed_tokens)),
            )
        hashes = hash_strings(parts)
        entries = self._memo.find(parts, hashes)
        if (is_miss := entries < 0).any():
            uncached = parts.filter(is_miss)
            entries[is_miss] = self._memo.add(
                uncached, hashes[is_miss], *self._library.merge(uncached)
            )
        return self._memo.read(entries)

    def _pre_tokens(self, texts: pa.Array) -> TokenizedWords:
        data, text_sizes = utf8_bytes(self._library.prepare(texts))
        text_offsets = np.append(segment_offsets(text_sizes), len(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._library.cuts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        encoded = parts.dictionary_encode()
        lengths = np.diff(np.searchsorted(offsets, text_offsets))
        return TokenizedWords(lengths, encoded.indices.to_numpy(), encoded.dictionary)
