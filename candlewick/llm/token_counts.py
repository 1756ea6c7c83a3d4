"""Keep token counts of documents up to date as they are edited.

A document's text is cut into leaves at points that no token crosses. A segment tree over the leaves
stores how many characters and tokens lie below each node. An edit encodes only the leaves that it
touches, and their neighbours where it reaches a leaf's edge, and then corrects the sums above them.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tokens import Encoder, chunk_starts, encoder
from candlewick.llm.words import slices, text_buffers

#: Chunks (a word and the white space before it) in a leaf, and characters from which leaves are cut anew.
LEAF, OVERFULL = 64, 4096

_TREE = "struct<chars:array<int>,tokens:array<int>>"
_KIND = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def count_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Documents with `token_tree` and `n_tokens`. Null and empty texts have 0 tokens.

    Columns of these names are replaced, all others and repeated rows stay as they are.
    """
    counted = docs.withColumn("token_tree", _build(tokenizer_dir)(F.col("text").cast("string")))
    return counted.withColumn("n_tokens", F.get("token_tree.tokens", F.lit(1)))


def apply_edits(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Apply `edits` to documents from count_tokens: new text, token_tree and n_tokens.

    edits is an array of at, removed and inserted: at character `at`, `removed` characters give way
    to the text `inserted`. Each edit sees the text that the ones before it left; positions beyond
    the end mean the end, and null fields mean 0 or no text. n_encoded tells how many characters
    were encoded again. Documents with null or no edits stay the same.
    """
    edited = _edit(tokenizer_dir)(F.col("text").cast("string"), "token_tree", F.col("edits").cast("array<struct<at:int,removed:int,inserted:string>>"))
    done = docs.withColumn("_edited", edited)
    for name in ("text", "token_tree", "n_encoded"):
        done = done.withColumn(name, F.col(f"_edited.{name}"))
    return done.withColumn("n_tokens", F.get("token_tree.tokens", F.lit(1))).drop("_edited")


class TokenTree:
    """Characters and tokens below each node; node 1 is the root, the children of n are 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        size = 1 << max(len(leaves) - 1, 0).bit_length()
        leaves = leaves + [(0, 0)] * (size - len(leaves))
        tree = cls([0] * size + [c for c, _ in leaves], [0] * size + [t for _, t in leaves])
        for node in range(size - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if char >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(self, text: str, at: int, removed: int, inserted: str, encode: Encoder) -> tuple[str, int]:
        """Apply one edit: the new text, and how many characters were encoded."""
        at = min(max(at, 0), len(text))
        end = min(at + max(removed, 0), len(text))
        new = text[:at] + inserted + text[end:]
        first, start = self.leaf_at(max(at - 1, 0))
        last, begin = self.leaf_at(max(min(end, len(text) - 1), 0))
        stop = begin + self.chars[last]
        region = new[start : stop + len(new) - len(text)]
        leaves = _leaves(region, encode) if len(region) > OVERFULL else [(len(region), _count(region, encode))]
        half = len(self.chars) // 2
        if len(leaves) > last - first + 1:
            known = [*zip(self.chars[half:], self.tokens[half:], strict=True)]
            fresh = TokenTree.over([x for x in known[: first - half] + leaves + known[last + 1 - half :] if x[0]])
            self.chars, self.tokens = fresh.chars, fresh.tokens
        else:
            for node, (c, t) in enumerate(leaves + [(0, 0)] * (last - first + 1 - len(leaves)), first):
                self.chars[node], self.tokens[node] = c, t
            while first > 1:
                first, last = first // 2, last // 2
                for node in range(first, last + 1):
                    self._sum(node)
        return new, len(region)


def _count(text: str, encode: Encoder) -> int:
    return len(encode.encode_text(text))


def _leaves(text: str, encode: Encoder) -> list[tuple[int, int]]:
    return _leaves_of(pa.array([text]), encode)[0]


def _leaves_of(text: pa.Array, encode: Encoder) -> list[list[tuple[int, int]]]:
    """(characters, tokens) of each text's leaves."""
    data, offsets = text_buffers(text)
    starts = chunk_starts(data, offsets)
    chunks = np.searchsorted(starts, offsets)
    found = encode.encode(text)
    of_chunk = np.append(found.chunk, len(found.ids))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[np.append(starts, len(data))]
    leaves = []
    for a, b in pairwise(chunks.tolist()):
        cuts = [*range(a, b, LEAF), b]
        leaves.append([(int(chars[y] - chars[x]), int(of_chunk[y] - of_chunk[x])) for x, y in pairwise(cuts)])
    return leaves


def _build(folder: str):
    @F.arrow_udf(_TREE)
    def build(text: pa.Array) -> pa.Array:
        trees = [TokenTree.over(leaves) for a, b in slices(text) for leaves in _leaves_of(text[a:b], encoder(folder))]
        return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _KIND)

    return build


def _edit(folder: str):
    kind = pa.struct([("text", pa.string()), ("token_tree", _KIND), ("n_encoded", pa.int64())])

    @F.arrow_udf(f"struct<text:string,token_tree:{_TREE},n_encoded:long>")
    def edit(text: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        done = []
        for body, tree, changes in zip(text, trees, edits, strict=True):
            body, tree, total = body.as_py(), tree.as_py(), 0
            for change in changes.as_py() or []:
                if change is None:
                    continue
                at = TokenTree(tree["chars"], tree["tokens"])
                body, n = at.edit(body or "", change["at"] or 0, change["removed"] or 0, change["inserted"] or "", encoder(folder))
                tree, total = {"chars": at.chars, "tokens": at.tokens}, total + n
            done.append({"text": body, "token_tree": tree, "n_encoded": total})
        return pa.array(done, kind)

    return edit
