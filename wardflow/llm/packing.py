"""Packing documents into training windows by multiway differencing.

Every document becomes token ids plus one end marker. Each task packs the
documents it reads in rounds of about `round_windows` windows. Documents are
cut into pieces of at most `piece` tokens, and the pieces of a round are dealt
to windows by Karmarkar-Karp multiway differencing: every piece starts as a
partial partition with one filled part, and the two partitions with the largest
imbalance are merged again and again, the fullest part of one with the emptiest
of the other. The windows come out nearly equal. If one still exceeds the
capacity, the round is dealt again with one window more.

Nothing is shuffled or collected, and a task holds one round of tokens and the
longest document.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

WINDOW = 2048
ROUND_WINDOWS = 192
END_ID = 1

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")

# The byte-level vocabulary's published split pattern, in its possessive form.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_level_encoding(ranks: bytes, added: dict[str, int]) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its id on each line.

    `added` maps texts that are one token wherever they occur to their ids.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, special_tokens=added,
                             mergeable_ranks={token: int(rank) for text, rank in pairs
                                              if (token := base64.b64decode(text)).decode("utf-8", "replace") not in added})


def deal(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing into `windows` parts.

    A part is a node of a binary forest: 0 is the empty part, then come the
    pieces, then the unions made by each merge.
    """
    heap, unions, made = [], [], len(sizes) + 1
    for i, size in enumerate(sizes):
        sums, parts = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], parts[0] = size, i + 1
        heap.append((-int(size) if windows > 1 else 0, i, sums, parts))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, sums, parts = heapq.heappop(heap)
        _, _, other_sums, other_parts = heapq.heappop(heap)
        sums = sums + other_sums[::-1]
        union = np.arange(made, made + windows)
        unions.append((parts, other_parts[::-1]))
        by_size = np.argsort(-sums, kind="stable")
        sums = sums[by_size] - sums[by_size[-1]]
        heapq.heappush(heap, (-int(sums[0]), order, sums, union[by_size]))
        made, order = made + windows, order + 1
    window = np.zeros(made, np.int64)
    if heap:
        window[heap[0][3]] = np.arange(windows)
    for left, right in reversed(unions):
        made -= windows
        window[left] = window[right] = window[made:made + windows]
    return window[1:len(sizes) + 1]


def deal_within(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Deal pieces to as few windows as keep every window within `capacity`."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = deal(sizes, windows)
        if np.bincount(window, sizes, windows).max(initial=0) <= capacity:
            return window
        windows += 1


def _pack_round(documents: list[tuple], capacity: int, piece: int, first: int) -> pd.DataFrame:
    rows = [(doc_id, start, min(piece, len(ids) - start), ids[start:start + piece].tobytes(), len(ids))
            for doc_id, ids in documents for start in range(0, len(ids), piece)]
    out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
    out["doc_id"] = out["doc_id"].astype("Int64")
    out["sequence_id"] = first + deal_within(out["length"].to_numpy(), capacity)
    out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
    return out


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = WINDOW, piece: int = WINDOW,
                   round_windows: int = ROUND_WINDOWS) -> DataFrame:
    """One row per piece: its ids (little-endian uint32) and its place in a window.

    `ranks_path` names the vocabulary's rank file and must be readable by the
    session; its bytes go to the tasks. The tokenizer's JSON file of the same
    name beside it lists the added tokens, such as '<|endoftext|>'. Null texts count as empty, and an empty
    text is its end marker alone. Repeated rows are packed as often as they
    occur. An empty table gives no rows. Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast((_read_bytes(ranks_path), _added_tokens(ranks_path)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_level_encoding(*ranks.value)
        sequence, waiting, tokens = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode_to_numpy(text or "", allowed_special="all")
                ids = np.append(ids, END_ID).astype("<u4")
                tokens += len(ids)
                waiting.append((None if pd.isna(doc_id) else int(doc_id), ids))
                if tokens >= round_windows * capacity:
                    packed = _pack_round(waiting, capacity, piece, sequence)
                    sequence, waiting, tokens = int(packed["sequence_id"].max()) + 1, [], 0
                    yield packed
        if waiting:
            yield _pack_round(waiting, capacity, piece, sequence)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(pack, PIECES)


def _read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _added_tokens(ranks_path: str) -> dict[str, int]:
    tokenizer = json.loads(_read_bytes(os.path.splitext(ranks_path)[0] + ".json"))
    return {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
