"""Byte-pair encoding as a stream: tokens are emitted as soon as no further text can change them.

A tokenizer file lists merges by priority. From them follows how many symbols
beyond a token's end can decide whether it forms (``Model.lookahead``). A word
longer than that is merged in windows, of which only the tokens further from the
open end are final. The state kept is thus bounded, however long the text.
"""

from __future__ import annotations

import json
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.normalizers import NFC

_NONE = (1 << 60, -1)  # the priority of a pair that has no merge
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, the tokenizer doesn't
_COMPOSED = NFC()


def _alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Model:
    """A tokenizer file of the kind that splits text into words and ends each with a suffix."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" or spec["decoder"]:
            raise ValueError("this tokenizer file prepares text in a way that isn't supported")
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        for rank, (left, right) in enumerate(pairs):
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.words = regex.compile(split["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Symbols beyond a token's end that can decide whether it forms or is merged further.

        Merges are taken by priority. ``taken`` has, for each token, how far a
        merge seen so far that would take it to the right can depend on what follows.
        """
        length = self.length = {i: 1 for i in self.ids.values()}
        formed: dict[int, int] = {}
        taken: dict[int, int] = {}
        for (left, right), (_, both) in self.merges.items():
            length[both] = length[left] + length[right]
            beyond = max(formed.get(right, 0), taken.get(right, 0))
            formed[both] = max(formed.get(both, 0), beyond, taken.get(left, 0) - length[right])
            taken[left] = max(taken.get(left, 0), length[right] + beyond)
        return max(chain([1], formed.values(), taken.values()))


class Remembered(dict):
    """Results of a function of short strings: those asked for since the last ``most`` new ones, and the ``most`` before."""

    def __init__(self, function: Callable[[str], tuple[int, ...]], most: int):
        super().__init__()
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, key: str) -> tuple[int, ...]:
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if len(key) < 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class Encoder:
    """Text to token IDs. What is remembered of frequent pieces and words only saves time."""

    def __init__(self, model: Model):
        self.model = model
        self.window = 4 * model.lookahead
        alphabet = _alphabet()
        self.inner = [model.ids[c] for c in alphabet]
        self.last = [model.ids[c + model.suffix] for c in alphabet]
        self.pieces = Remembered(self.tokens_of_piece, 50_000)
        self.words = Remembered(self.tokens_of_word, 50_000)
        pairs = np.array([left * len(model.names) + right for left, right in model.merges], np.int64)
        self.order = np.append(np.argsort(pairs), len(pairs))  # priorities of the sorted pairs
        self.pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self.formed = np.array([both for _, both in model.merges.values()], np.int64)

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The IDs of each text, a million characters or one text at a time."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > 1_000_000:
                yield from self.encode_together(some)
                some, size = [], 0
        yield from self.encode_together(some)

    def encode_together(self, texts: list[str]) -> Iterator[list[int]]:
        """Like ``encode``; each different word of all texts is merged once, together with those of its length."""
        special, words, ends = self.model.special, [], [0]
        for text in texts:
            for part in self.model.marks.split(text) if any(s in text for s in special) else [text]:
                if part in special:
                    words.append(f" {part}")  # no word has a blank
                else:
                    words += self.model.words.findall(self.prepared(part))
            ends.append(len(words))
        found = pa.array(words, pa.large_string()).dictionary_encode()
        tokens = self.tokens_of_words(found.dictionary.to_pylist()).take(found.indices)
        ids, starts = tokens.flatten().to_numpy(), tokens.offsets.to_numpy()[ends].tolist()
        return (ids[start:end].tolist() for start, end in pairwise(starts))

    def tokens_of_words(self, words: list[str]) -> pa.ListArray:
        """The IDs of each word, or of a special token after a blank."""
        data = [word.encode() for word in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        sizes[[word.startswith(" ") for word in words]] = 0
        together = (sizes > 0) & (sizes <= min(self.window, 32))
        rows, parts = [], []
        for size in np.unique(sizes[together]).tolist():
            same = np.flatnonzero(sizes == size)
            symbols = np.frombuffer(b"".join([data[i] for i in same.tolist()]), np.uint8).reshape(-1, size)
            symbols = np.column_stack([np.array(self.inner)[symbols[:, :-1]], np.array(self.last)[symbols[:, -1]]])
            for at, tokens in self.merged_rows(symbols):
                rows.append(same[at])
                parts.append(tokens)
        for i in np.flatnonzero(~together).tolist():
            ids = self.words[words[i]] if sizes[i] else [self.model.special[words[i][1:]]]
            rows.append(np.array([i]))
            parts.append(np.array([ids]))
        counts = np.zeros(len(words) + 1, np.int64)
        for at, tokens in zip(rows, parts):
            counts[at + 1] = tokens.shape[1]
        starts = counts.cumsum()
        flat = np.empty(starts[-1], np.int32)
        for at, tokens in zip(rows, parts):
            flat[starts[at][:, None] + np.arange(tokens.shape[1])] = tokens
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat))

    def priorities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Of each pair; the number of merges for those that have none."""
        pairs = left * len(self.model.names) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.order[at], len(self.formed))

    def merged_rows(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``merged`` for each row: row numbers and their tokens, as soon as no pair of them has a merge."""
        rows, ranks = np.arange(len(tokens)), self.priorities(tokens[:, :-1], tokens[:, 1:])
        while ranks.size:
            merging = ranks.min(axis=1) < len(self.formed)
            yield rows[~merging], tokens[~merging]
            rows, tokens, ranks = rows[merging], tokens[merging], ranks[merging]
            line, at = np.arange(len(rows)), ranks.argmin(axis=1)
            both = tokens[line, at] = self.formed[ranks[line, at]]
            # Every row gets shorter by one token.
            tokens = tokens[np.arange(tokens.shape[1]) != at[:, None] + 1].reshape(len(rows), tokens.shape[1] - 1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(len(rows), ranks.shape[1] - 1)
            some = np.flatnonzero(at > 0)
            ranks[some, at[some] - 1] = self.priorities(tokens[some, at[some] - 1], both[some])
            some = np.flatnonzero(at < ranks.shape[1])
            ranks[some, at[some]] = self.priorities(both[some], tokens[some, at[some] + 1])
        yield rows, tokens

    def encode(self, text: str) -> Iterator[int]:
        """The IDs of a whole text, special tokens in it included."""
        special = self.model.special
        parts = self.model.marks.split(text) if any(s in text for s in special) else [text]
        for part in parts:
            if part in special:
                yield special[part]
            elif part:
                yield from chain.from_iterable(map(self.pieces.__getitem__, self.split(part)))

    @staticmethod
    def prepared(text: str) -> str:
        """Composed and lower-cased."""
        try:
            text.encode("latin-1")  # quick, and such texts are composed already
        except UnicodeEncodeError:
            # Python's own tables may know newer characters than the tokenizer's.
            text = _COMPOSED.normalize_str(text).replace("Σ", "σ")
        return text.lower()

    @classmethod
    def split(cls, text: str) -> list[str]:
        """Prepared pieces between white space, which no token crosses."""
        text = cls.prepared(text)
        if any(c in text for c in _SEPARATORS):
            return regex.split(r"\s+", text)
        return text.split()

    def tokens_of_piece(self, piece: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.words.__getitem__, self.model.words.findall(piece))))

    def tokens_of_word(self, word: str) -> tuple[int, ...]:
        return tuple(self.stream(self.symbols(word)))

    def symbols(self, word: str) -> Iterator[int]:
        data = word.encode()
        yield from map(self.inner.__getitem__, data[:-1])
        yield self.last[data[-1]]

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Merge one word's symbols as they come, holding back what may still change."""
        held: list[int] = []
        for symbol in symbols:
            held.append(symbol)
            if len(held) > self.window:
                start = 0
                for token in self.merged(held):
                    end = start + self.model.length[token]
                    if end > len(held) - self.model.lookahead:
                        break
                    yield token
                    start = end
                held = held[start:]
        yield from self.merged(held)

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge the leftmost pair of the highest priority until no pair has one."""
        tokens, merge = list(symbols), self.model.merges.get
        ranks = [merge(p, _NONE) for p in zip(tokens, tokens[1:])]
        while ranks:
            best = min(ranks)
            if best is _NONE:
                break
            at = ranks.index(best)
            tokens[at : at + 2] = [best[1]]
            del ranks[at]
            if at:
                ranks[at - 1] = merge((tokens[at - 1], best[1]), _NONE)
            if at < len(ranks):
                ranks[at] = merge((best[1], tokens[at + 1]), _NONE)
        return tokens


class Decoder:
    """Token IDs to text, a few at a time; the state is the bytes of an unfinished character."""

    def __init__(self, model: Model):
        self.names = model.names
        self.numbers = {i: str(i) for i in model.names}
        byte = {c: bytes([b]) for b, c in enumerate(_alphabet())}
        special = set(model.special.values())
        self.bytes = {i: name.encode() for i, name in model.names.items() if i in special}
        for i, name in model.names.items():
            if i not in special:
                word = name.removesuffix(model.suffix)
                self.bytes[i] = b"".join(map(byte.__getitem__, word)) + (b" " if word != name else b"")

    def tokens(self, ids: Iterable[int]) -> str:
        """The tokens' own names with blanks between, which is how a file without a decoder shows them."""
        return " ".join(map(self.names.__getitem__, ids))

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, with a blank after each word; broken characters give U+FFFD."""
        state = getincrementaldecoder("utf-8")(errors="replace")
        for some in batched(ids, 1_000):
            yield state.decode(b"".join(map(self.bytes.__getitem__, some)))
        yield state.decode(b"", True)


@lru_cache(maxsize=2)
def _coders(text: str) -> tuple[Encoder, Decoder]:
    """One pair per worker process and file, so that what it remembers serves many tasks."""
    model = Model(text)
    return Encoder(model), Decoder(model)


def _each_text(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, columns: list[tuple[str, str, pa.DataType]], result) -> DataFrame:
    """``result(decoder, ids)`` gives the values of ``columns`` for each text, or list of token IDs; null ones are empty."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, whatever the data's size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(spec.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                given = (x.as_py() for x in part.column("text"))
                lists = pa.types.is_nested(part.column("text").type)
                tokens = (x or [] for x in given) if lists else encoder.encode_all(x or "" for x in given)
                rows = [result(decoder, ids) for ids in tokens]
                values = [pa.array(v, kind) for v, (_, _, kind) in zip(zip(*rows), columns)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *values], names=["id", *(c[0] for c in columns)])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(run, ", ".join([f"id {kind}", *(f"{name} {sql}" for name, sql, _ in columns)]))
    return out.withColumnRenamed("id", id_col)


def encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's token IDs, in ``tokens``, by the tokenizer file at the driver's path ``tokenizer``."""
    columns = [("tokens", "array<int>", pa.list_(pa.int32()))]
    return _each_text(docs, tokenizer, id_col, text_col, columns, lambda _, ids: (ids,))


def decoded(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """The readable ``text`` of each row's token IDs; no tokens, or null, give an empty text."""
    columns = [("text", "string", pa.string())]
    return _each_text(tokens, tokenizer, id_col, tokens_col, columns, lambda decoder, ids: ("".join(decoder.text(ids)),))


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Check figures of each text's tokens: ``n_tokens``, ``ids_sha256`` (decimal IDs joined by blanks),
    ``decoded_sha256`` (the tokens' names joined by blanks) and ``text_sha256`` (the text that ``decoded`` gives)."""

    def digests(decoder: Decoder, ids: list[int]) -> tuple[int, str, str, str]:
        shown = " ".join(map(decoder.numbers.__getitem__, ids)), decoder.tokens(ids), "".join(decoder.text(ids))
        return len(ids), *(sha256(x.encode()).hexdigest() for x in shown)

    columns = [("n_tokens", "bigint", pa.int64()), ("ids_sha256", "string", pa.string()), ("decoded_sha256", "string", pa.string())]
    columns.append(("text_sha256", "string", pa.string()))
    return _each_text(docs, tokenizer, id_col, text_col, columns, digests)
