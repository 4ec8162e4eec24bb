"""Pack documents into training sequences of a fixed length, conflicts kept apart.

Best fit over bins ordered by the room they have left.  Every bin carries a
bitmap of its sources and one of its duplicate clusters; when the tightest bin
does not suit a document, the search goes on to its successors until one does.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.text import WORD, slices

ship_by_value(__name__)


def best_fit(items: list[tuple[int, int, int]], capacity: int, max_sources: int) -> list[tuple[int, int]]:
    """Bin and offset of every item (length, source bit, cluster bit), in the order given.

    Longer items are placed first.  A bin takes an item when it has the room,
    holds nothing of the item's cluster, and ends with ``max_sources``
    sources at most.  A cluster bit of 0 conflicts with nothing.
    """
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r left
    sources: list[int] = []
    clusters: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(items)
    previous, left, search, at = None, 0, 0, 0
    for k in sorted(range(len(items)), key=lambda k: (-items[k][0], items[k][1:], k)):
        length, source, cluster = items[k]
        found, room = None, 0
        # bins that did not suit an item don't suit its twin: only the one it went to has changed,
        # which comes first if it can take another, and else the search goes on where it ended
        if items[k] != previous:
            previous, search, at = items[k], length, 0
        elif not cluster and 0 < length <= left:
            found, room = with_room[left].pop(), left
            if not with_room[left]:
                rooms ^= 1 << left
        while found is None and (above := rooms >> search):
            if step := (above & -above).bit_length() - 1:
                search, at = search + step, 0
            suited = with_room[search]
            while at < len(suited) and (clusters[suited[at]] & cluster or (sources[suited[at]] | source).bit_count() > max_sources):
                at += 1
            if at < len(suited):
                found, room = suited.pop(at), search
                if not suited:
                    rooms ^= 1 << search
            else:
                search, at = search + 1, 0
        if found is None:
            found, room = len(sources), capacity
            sources.append(0)
            clusters.append(0)
        sources[found] |= source
        clusters[found] |= cluster
        placed[k] = found, capacity - room
        left = room - length
        if left:
            with_room[left].append(found)
            rooms |= 1 << left
    return placed


def _bits(values: list, shared_only: bool) -> list[int]:
    """A bit of its own for every distinct value; 0 for those that occur once, if asked."""
    count: dict = {}
    for v in values:
        count[v] = count.get(v, 0) + 1
    number = {v: n for n, v in enumerate(v for v in count if count[v] > 1 or not shared_only)}
    return [1 << number[v] if v in number else 0 for v in values]


def pack(docs: DataFrame, capacity: int = 2048, max_sources: int = 3, with_text: bool = False,
         group_rows: int = 16384) -> DataFrame:
    """Place every word of every document into sequences of ``capacity`` words.

    Returns one row per piece: sequence_id, offset (words before it in the
    sequence), doc_id, piece (0 first), start (words before it in the
    document), n_words, and its text if asked.  A document longer than a
    sequence is cut into full sequences and a rest.  A sequence holds
    documents of at most ``max_sources`` sources and never two with equal
    texts.  Documents are dealt evenly over the tasks and packed in groups of
    ``group_rows``; only the last bins of a group stay partly empty.

    A document without words (null text included) gives one row with
    n_words 0 and no sequence.  A null source is a source of its own.
    Repeated rows are packed apart; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    given = docs.select("doc_id", "source", F.xxhash64(text, F.octet_length(text)).alias("cluster"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                        (text if with_text else F.lit("")).alias("text"))
    columns = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.IntegerType()),
               docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
               T.StructField("n_words", T.LongType())]
    schema = T.StructType(columns + [T.StructField("text", T.StringType())] * with_text)

    def cut(value: str, starts: list[int]) -> list[str]:
        """The text in pieces that begin at the given words; white space stays with the piece before."""
        if len(starts) == 1:
            return [value]
        wanted, places = set(starts[1:]), [0]
        places += [m.start() for n, m in enumerate(re.finditer(WORD, value)) if n in wanted]
        return [value[a:b] for a, b in zip(places, [*places[1:], len(value)])]

    def run(batches):
        first = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text", 32 << 20, group_rows):
            ids, sizes, texts = (batch[c].to_pylist() for c in ("doc_id", "n_words", "text"))
            bits = list(zip(_bits(batch["source"].to_pylist(), False), _bits(batch["cluster"].to_pylist(), True)))
            pieces = [(k, n, start, min(capacity, size - start)) for k, size in enumerate(sizes)
                      for n, start in enumerate(range(0, size, capacity))]
            placed = best_fit([(length, *bits[k]) for k, _, _, length in pieces], capacity, max_sources)
            out = [(first + number, offset, ids[k], n, start, length)
                   for (number, offset), (k, n, start, length) in zip(placed, pieces)]
            out += [(None, None, ids[k], 0, 0, 0) for k, size in enumerate(sizes) if not size]
            first += 1 + max((number for number, _ in placed), default=0)
            arrays = [pa.array(column, kind) for column, kind in zip(
                list(zip(*out)), (pa.int64(), pa.int32(), batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64()))]
            if with_text:
                cuts = [piece for k, size in enumerate(sizes) if size
                        for piece in cut(texts[k], list(range(0, size, capacity)))]
                arrays.append(pa.array(cuts + [texts[k] for k, size in enumerate(sizes) if not size], pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return given.repartition(tasks).mapInArrow(run, schema)
