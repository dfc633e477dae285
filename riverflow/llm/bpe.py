"""Byte-level BPE encoding and decoding with an automaton compiled from the merge list.

The automaton reads tokens: after token ``a`` it accepts ``b`` exactly if BPE leaves the two side by side.
Each merge ``u + v`` adds a gadget. It takes away the arc from ``u`` to ``v`` and adds the token ``uv``,
which inherits the arcs that at this moment lead into ``u`` and out of ``v``. As a string has exactly one
path, encoding a pre-split word means to follow arcs, longest token first, and decoding means to emit the
labels of the arcs. The full transition table of 50,000 tokens would not fit a task, so an arc is compiled
when it is first asked for, from the two gadgets that made its ends, and then kept.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverflow.llm.words import slices
from riverflow.session import prepare

#: Splits of byte-level BPE: contractions, then words, numbers or symbols with one space before them, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A stretch of white space with what follows up to the next white space; splits never depend on more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
#: Bytes that the remembered stretches and their ids may take before they are forgotten.
REMEMBERED = 75_000_000
#: Arcs that a task keeps, 8 bytes each.
_KEPT_ARCS = 1 << 20
_NEVER = 1 << 40
#: Marks the end of a word where the vocabulary does; the byte occurs in no UTF-8 text.
_END = b"\xff"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Table:
    """A fixed map from whole numbers to whole numbers that looks up many keys at once."""

    def __init__(self, items: dict[int, int]):
        self._size = 1 << (4 * len(items) + 1).bit_length()
        self._keys, self._values = np.full(self._size, -1, np.int64), np.zeros(self._size, np.int64)
        keys, values = np.array(list(items), np.int64), np.array(list(items.values()), np.int64)
        slots = scatter(keys, self._size)
        while len(keys):
            free = np.flatnonzero(self._keys[slots] < 0)
            self._keys[slots[free]], self._values[slots[free]] = keys[free], values[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) % self._size

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        slots = scatter(keys, self._size)
        found = self._keys[slots]
        clash = np.flatnonzero((found != keys) & (found >= 0))
        while len(clash):
            slots[clash] = (slots[clash] + 1) % self._size
            found[clash] = self._keys[slots[clash]]
            clash = clash[(found[clash] != keys[clash]) & (found[clash] >= 0)]
        return np.where(found == keys, self._values[slots], default)


def scatter(keys: np.ndarray, slots: int) -> np.ndarray:
    """A slot for each key; ``slots`` is a power of two."""
    return (keys * 0x2545F4914F6CDD1D >> 30) & (slots - 1)


class BpeAutomaton:
    """Encoder and decoder of a tokenizer file's vocabulary, merges and added tokens.

    Covers byte-level BPE with or without an end-of-word suffix and with or without lower-casing.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, alphabet = spec["model"]["vocab"], byte_alphabet()
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._end = _END if suffix else b""

        def label(token: str) -> bytes:
            ended = bool(suffix) and token.endswith(suffix)
            return bytes(alphabet[c] for c in (token[:-len(suffix)] if ended else token)) + (_END if ended else b"")

        labels = {i: label(token) for token, i in vocabulary.items()}
        size = max(labels) + 1
        self._made, self._head, self._tail = np.full(size, -1), np.arange(size), np.arange(size)
        merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            head, tail, token = vocabulary[left], vocabulary[right], vocabulary[left + right]
            merges[head << 20 | tail] = rank
            self._made[token], self._head[token], self._tail[token] = rank, head, tail
        self._merges = Table(merges)
        self._arcs = np.full(_KEPT_ARCS, -1, np.int64)
        tokens = np.array(sorted(labels))
        reachable = (self._made[tokens] < 0) | self._open(self._head[tokens], self._tail[tokens])
        unused = (_END, _END + _END) if suffix else ()
        self._compile_labels({labels[i]: i for i in tokens[reachable].tolist() if labels[i] not in unused}, size)

        self._lower = "Lowercase" in json.dumps(spec.get("normalizer"))
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self._words = regex.compile(next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), WORD_PATTERN))
        self._stretches = re.compile(_STRETCH)
        self._added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        names = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile("(" + "|".join(map(regex.escape, names)) + ")")
        self._known: dict[str, bytes] = {}
        self._held = 0

        labels |= {i: content.encode() for content, i in self._added.items()}
        shown = [labels.get(i, b"").replace(_END, b" ") if suffix else labels.get(i, b"") for i in range(max(labels) + 1)]
        self._label_bytes = np.frombuffer(b"".join(shown), np.uint8)
        self._label_starts = np.cumsum([0, *map(len, shown)])

    def _compile_labels(self, tokens: dict[bytes, int], size: int) -> None:
        """Tables that find the longest token at a place byte by byte, and then the next shorter ones."""
        nodes, steps, token_at = {b"": 0}, {}, [-1]
        self._length, self._shorter = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        for label, token in tokens.items():
            self._length[token] = len(label)
            for n in range(1, len(label) + 1):
                part = label[:n]
                if part not in nodes:
                    steps[nodes[label[:n - 1]] << 8 | label[n - 1]] = nodes[part] = len(nodes)
                    token_at.append(tokens.get(part, -1))
                if n < len(label) and part in tokens:
                    self._shorter[token] = tokens[part]
        self._steps, self._token_at = Table(steps), np.array(token_at)

    def _open(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge before that of ``a`` and ``b`` themselves has taken away the arc between them.

        A token's arcs come from its parts, so the arc is traced back part by part to single bytes. On the
        way each arc must have outlived the merge that made the later of the two tokens.
        """
        ok, rows = np.ones(len(a), bool), np.arange(len(a))
        while len(rows):
            made_a, made_b = self._made[a], self._made[b]
            on = (made_a >= 0) | (made_b >= 0)
            rows, a, b, made_a, made_b = rows[on], a[on], b[on], made_a[on], made_b[on]
            a, b = np.where(made_a >= made_b, self._tail[a], a), np.where(made_b >= made_a, self._head[b], b)
            ended = self._merges.get(a << 20 | b, _NEVER)
            # merges work from the left: one that ends the arc while it makes the right token comes first
            on = np.where(made_b > made_a, ended > made_b, ended >= made_a)
            ok[rows[~on]] = False
            rows, a, b = rows[on], a[on], b[on]
        return ok

    def _arc(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each token of ``b`` may follow that of ``a``; the arcs asked for last are kept."""
        pairs = a << 20 | b
        slots = scatter(pairs, _KEPT_ARCS)
        kept = self._arcs[slots]
        new = np.flatnonzero(kept >> 1 != pairs)
        if len(new):
            follows = self._merges.get(pairs[new], _NEVER) == _NEVER
            follows[follows] = self._open(a[new[follows]], b[new[follows]])
            kept[new] = self._arcs[slots[new]] = pairs[new] << 1 | follows
        return kept & 1 == 1

    def _longest(self, data: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The longest token that starts at each place."""
        token, node, rows = np.full(len(at), -1), np.zeros(len(at), np.int64), np.arange(len(at))
        while len(rows):
            node = self._steps.get(node << 8 | data[at], -1)
            on = node >= 0
            rows, node, at, end = rows[on], node[on], at[on] + 1, end[on]
            found = self._token_at[node]
            token[rows[found >= 0]] = found[found >= 0]
            on = at < end
            rows, node, at, end = rows[on], node[on], at[on], end[on]
        return token

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-split words one after the other, and the number of each.

        The state after some bytes of a word is the last token of their encoding. All words move on by one
        byte at a time: each token that starts there and may follow the state gives a later state. Each
        place gets one state only, so the path back from the end of a word is its encoding.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ends = np.cumsum(lengths)
        starts = ends - lengths
        longest = self._longest(data, np.arange(len(data)), np.repeat(ends, lengths))
        gaps = np.arange(len(words))  # a word has one state more than bytes
        states = np.full(len(data) + len(words), -1)
        longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for offset, count in enumerate(longer):
            rows = order[:count]
            token, at = longest[starts[rows] + offset], starts[rows] + gaps[rows] + offset
            on = (token >= 0) & ((states[at] >= 0) | (offset == 0))
            token, at = token[on], at[on]
            while len(token):
                follows = self._arc(states[at], token) if offset else np.ones(len(token), bool)
                states[at[follows] + self._length[token[follows]]] = token[follows]
                token = self._shorter[token]
                token, at = token[token >= 0], at[token >= 0]

        rows, at = np.flatnonzero(lengths), ends + gaps
        places, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(rows):
            token = states[at[rows]]
            places.append(rows)
            tokens.append(token)
            at[rows] -= self._length[token]
            rows = rows[at[rows] > starts[rows] + gaps[rows]]
        place, token = np.concatenate(places[::-1]), np.concatenate(tokens[::-1])
        return token[np.argsort(place, kind="stable")].astype(np.int32), np.bincount(place, minlength=len(words))

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches of text not met before."""
        split = [self._split(self._plain(s)) for s in stretches]
        ids, counts = self.encode_words([w.encode() + self._end for ws in split for w in ws])
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, split)])]
        data = ids.tobytes()
        for stretch, start, end in zip(stretches, (4 * ends[:-1]).tolist(), (4 * ends[1:]).tolist()):
            self._known[stretch] = data[start:end]
            self._held += 200 + 2 * len(stretch) + end - start

    def _split(self, stretch: str) -> list[str]:
        letters = stretch[1:] if stretch[0] == " " else stretch
        if letters.isalpha():  # the common case, without the pattern's cost
            return [letters if self._end else stretch]
        return self._words.findall(stretch)

    def _plain(self, text: str) -> str:
        if not self._lower:
            return text
        return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each whole text as little-endian 32-bit numbers. The names of added tokens stand
        for these tokens."""
        split = []
        for text in texts:
            if any(name in text for name in self._added):
                parts = self._added_pattern.split(text)
                split.append([s for p in parts for s in ([p] if p in self._added else self._stretches.findall(p))])
            else:
                split.append(self._stretches.findall(text))
        if self._held > REMEMBERED:
            self._known.clear()
            self._held = 0
        self._learn(list({s for ss in split for s in ss if s not in self._known}))
        for name, token in self._added.items():
            self._known[name] = np.array([token], "<i4").tobytes()
        return [b"".join([self._known[s] for s in ss]) for ss in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        starts = self._label_starts[ids]
        lengths = self._label_starts[ids + 1] - starts
        before = np.cumsum(lengths) - lengths
        places = np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
        return self._label_bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def kept_automaton(tokenizer_json: str) -> BpeAutomaton:
    """The automaton of a tokenizer, kept with what it remembers for the later tasks of the same Python worker."""
    return BpeAutomaton(tokenizer_json)


def encode_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id, ids (array of int) and decoded (their text again) of every row of ``docs`` (doc_id, text).

    A null text counts as empty and has no ids. Repeated rows give equal results; other columns are not read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept_automaton(shipped.value)
        for batch in batches:
            for part in slices(batch):
                ids = [np.frombuffer(i, "<i4") for i in automaton.encode(part["text"].to_pylist())]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(map(automaton.decode, ids), pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, decoded string")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; return the number of tokens and digests of the ids and the text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, by default byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names.
    """
    prepare(spark)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokens = encode_decode(spark.read.parquet(f"{root}/documents.parquet"), file.read())
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
