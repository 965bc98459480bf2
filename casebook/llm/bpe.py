"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, with repeated pieces encoded once.

Texts are cut where no token can reach over (``textbytes.safe_cuts``). Each
distinct piece is encoded the first time a Python worker meets it, and its
ids are reused afterwards; pieces are told apart by a 64-bit hash. Pieces of plain Latin text run through ``tiktoken``
with the vocabulary of the same file, which merges the same pairs in the same
order several times faster; every other piece runs through ``tokenizers``.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from casebook.llm.textbytes import piece_hashes, pieces, safe_cuts

# A slot holds the piece seen last among those whose hashes share its low bits.
CACHE_SLOTS = 1 << 21
MAX_CACHED_IDS = 8 << 20
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces that can run through tiktoken together: white space, then visible
# Latin-1 characters without the "|" of special tokens.
PLAIN_PIECE = r"^[ \n\t\r]+[!-{}~¡-¬®-ÿ]+$"


def byte_alphabet() -> dict[str, int]:
    """The byte that each printable stand-in character of a byte-level vocabulary means."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes pieces of text with one tokenizer file and remembers their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        self._suffix = spec["model"].get("end_of_word_suffix") or ""
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        special = {t["content"] for t in spec["added_tokens"]}
        ranks, self._length = {}, np.zeros(self.size, np.int64)
        self._ends_word = np.zeros(self.size, bool)
        for token, i in vocab.items():
            if token in special:
                continue
            ends = bool(self._suffix) and token.endswith(self._suffix)
            raw = bytes(alphabet[c] for c in (token.removesuffix(self._suffix) if ends else token))
            # White space never occurs inside a word, so a line end can mark the word's end.
            ranks[raw + b"\n" * ends] = i
            self._ends_word[i], self._length[i] = ends, len(raw)
        if self._suffix:
            ranks[b"\n"] = vocab[next(c for c, b in alphabet.items() if b == 10)]
            split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self._words = regex.compile(split)
        self._merger = tiktoken.Encoding(
            "pieces", pat_str=r"[^ \n]+\n" if self._suffix else BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(CACHE_SLOTS, np.uint64)
        self._starts = np.zeros(CACHE_SLOTS, np.int32)
        self._counts = np.zeros(CACHE_SLOTS, np.int32)
        self._ids = np.zeros(MAX_CACHED_IDS, np.uint16 if self.size <= 1 << 16 else np.uint32)
        self._used = 0

    def _encode_new(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that are not known yet, one after another, and each piece's count."""
        is_plain = pc.match_substring_regex(new, PLAIN_PIECE).to_numpy(zero_copy_only=False)
        plain, rest = new.filter(pa.array(is_plain)).to_pylist(), new.filter(pa.array(~is_plain)).to_pylist()
        ids, counts = np.zeros(0, np.int64), np.zeros(len(new), np.int64)
        if plain and self._suffix:
            # Each word gets a line end, each piece one space before it.
            marked = self._words.sub("\\g<0>\n", " ".join(map(str.strip, plain)).lower())
            signs = np.frombuffer(marked.encode(), np.uint8)
            words = np.append(np.cumsum(signs == 10)[signs == 32], np.count_nonzero(signs == 10))
            ids = np.array(self._merger.encode_ordinary(marked), np.int64)
            counts[is_plain] = np.diff(np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)[words], prepend=0)
        elif plain:
            ids = np.array(self._merger.encode_ordinary("".join(plain)), np.int64)
            sizes = np.cumsum(pc.binary_length(pa.array(plain)).to_numpy())
            counts[is_plain] = np.diff(np.searchsorted(np.cumsum(self._length[ids]), sizes) + 1, prepend=0)
        if rest:
            got = [e.ids for e in self.library.encode_batch_fast(rest, add_special_tokens=False)]
            first = len(ids) + np.append(0, np.cumsum([len(x) for x in got])[:-1])
            ids = np.concatenate([ids, *(np.array(x, np.int64) for x in got)])
            starts = np.cumsum(np.where(is_plain, counts, 0)) - counts
            counts[~is_plain] = [len(x) for x in got]
            starts[~is_plain] = first
            ids = gather(ids, starts, counts)
        return ids, counts

    def encode_pieces(self, flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces between successive ``bounds`` one after another, and each piece's count."""
        hashes = piece_hashes(flat, bounds)
        slots = (hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        missing = np.flatnonzero(self._hashes[slots] != hashes)
        starts, counts = self._starts[slots].astype(np.int64), self._counts[slots].astype(np.int64)
        source = self._ids
        if len(missing):
            _, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
            chosen = missing[first]
            new, sizes = self._encode_new(pieces(flat, bounds).take(pa.array(chosen)))
            new_starts = np.cumsum(sizes) - sizes
            source = np.concatenate([self._ids[:self._used], new.astype(self._ids.dtype)])
            starts[missing], counts[missing] = (self._used + new_starts)[again], sizes[again]
            if self._used + len(new) > MAX_CACHED_IDS:
                self._forget()
            if len(new) <= MAX_CACHED_IDS:
                at = slots[chosen]
                self._ids[self._used:self._used + len(new)] = new
                self._hashes[at] = hashes[chosen]
                self._starts[at], self._counts[at] = self._used + new_starts, sizes
                self._used += len(new)
        return gather(source, starts, counts), counts

    def encode(self, flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids start (one more than texts)."""
        if not len(flat):
            return np.zeros(0, self._ids.dtype), np.zeros(len(starts), np.int64)
        cuts = safe_cuts(flat, starts)
        ids, counts = self.encode_pieces(flat, cuts)
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(cuts, starts)]


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + count]`` one after another."""
    shift = starts - np.append(0, np.cumsum(counts)[:-1])
    return values[np.arange(counts.sum()) + np.repeat(shift, counts)]


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker and tokenizer file."""
    return PieceEncoder(path)
