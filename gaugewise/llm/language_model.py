"""Language-model scores of documents by online logistic context mixing.

Tokens are lower-cased words and one end per text.  The model first names the class of a
text, by how often it uses each byte (languages and kinds of text differ there), then
spells a word as its bytes and a space, the end as a line feed; every byte is a few
binary decisions of a prefix code.  Hashed contexts (the last two to four bytes and the
word so far, with and without the class, and with how the word before ended) each predict
a decision from how the training words went on.  Gated weights combine the predictions.

Every training text takes part in all that is learned: the classes, the context counts
and the weights.  For the weights each use of a word is predicted from all other uses, as
if it were left out of the counts, so they also suit words that are new.

A word is spelled alike wherever class and ending before are the same, so it is scored
once for each and joined to the blocks of documents that use it, with its training count.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.text import numbered, slices, words
from gaugewise.sources.sinks import snapshot

ship_by_value(__name__)

END = "\n"
#: Slots of the table that all contexts share, two bytes each; it is all that is sent to every task.
SLOT_BITS = 24
CHUNK_BITS = 16
#: Words that one task adds to its table.
TABLE_WORDS = 4_000_000
#: Classes of texts.
CLASSES = 8
#: How the word before ended: there was none, the end of a sentence, or anything else.
NO_WORD, SENTENCE, OTHER = ENDINGS = range(3)
#: A word is counted by its kind: the class of its text and the ending before it.
KINDS = CLASSES * len(ENDINGS)
WORD_SO_FAR = 0
#: What a context knows besides the bytes: nothing, the class, or the class and the ending before.
ALONE, CLASSED, FOLLOWING = range(3)
#: Bytes that each context looks back within the word, and what else it knows.
CONTEXTS = ((2, ALONE), (2, CLASSED), (3, ALONE), (4, CLASSED), (WORD_SO_FAR, ALONE), (WORD_SO_FAR, CLASSED), (WORD_SO_FAR, FOLLOWING))
#: Weight sets, by how often the word so far was seen at all and in the class.
GATED = (4, 5)
LEVELS = 8
GATES = LEVELS * LEVELS
#: Words between two refinements of the weights.
BLOCK = 2_000
#: A count is kept as one of 256 steps: exact up to 32, then within 4%.
STEPS = np.concatenate([np.arange(33.0), 32 * 1.08 ** np.arange(1, 224)])


class PrefixCode:
    """A Huffman code of the bytes: for every byte the nodes it passes and the bits taken there."""

    def __init__(self, counts: np.ndarray):
        heap = [(float(c) + 1e-3, b, b) for b, c in enumerate(counts)]
        heapq.heapify(heap)
        children, node = {}, 256
        while len(heap) > 1:
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            children[node] = a[2], b[2]
            heapq.heappush(heap, (a[0] + b[0], node, node))
            node += 1
        paths, open_nodes = {}, [(node - 1, ())]
        while open_nodes:
            at, path = open_nodes.pop()
            if at < 256:
                paths[at] = path
            else:
                open_nodes += [(child, (*path, (at - 256, bit))) for bit, child in enumerate(children[at])]
        self.length = np.array([len(paths[b]) for b in range(256)])
        self.start = np.cumsum(self.length) - self.length
        self.node = np.array([n for b in range(256) for n, _ in paths[b]], np.int64)
        self.bit = np.array([bit for b in range(256) for _, bit in paths[b]], np.int8)
        self.salt = (self.node.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)

    def decisions(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every decision of the bytes: the byte's position, and the place in the code."""
        length = self.length[data]
        byte = np.repeat(np.arange(len(data)), length)
        return byte, np.arange(len(byte)) + np.repeat(self.start[data] - (np.cumsum(length) - length), length)


def byte_shares(texts: list[bytes]) -> np.ndarray:
    """Square roots of the share of every byte value in each text."""
    found = np.zeros((len(texts), 256))
    for row, text in zip(found, texts):
        row += np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
    return np.sqrt(found)


def nearest(shares: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(1) - 2 * shares @ centres.T).argmin(1)


def learn_classes(texts: DataFrame, turns: int = 3) -> np.ndarray:
    """Centres of the classes, by k-means over the byte shares of all texts; without texts there is one class.

    One class is split in two, these again and so on, each at the byte value
    that varies most in it; a few turns of k-means follow every split.
    """
    def share(batches):
        for batch in slices(batches, "text", 4 << 20, 4096):
            found = byte_shares(pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.float16).tobytes()])], names=["shares"])

    shares = snapshot(texts.where(F.octet_length("text") > 0).select("text").mapInArrow(share, "shares binary"), "byte_shares", compression="zstd")

    def gather(centres: np.ndarray) -> np.ndarray:
        """Per class the number of its texts, and the sums and squared sums of their shares."""
        def run(batches):
            total = np.zeros((len(centres), 1 + 2 * 256))
            for batch in batches:
                for part in batch["shares"]:
                    found = np.frombuffer(part.as_buffer(), np.float16).reshape(-1, 256).astype(np.float32)
                    member = (nearest(found, centres.astype(np.float32)) == np.arange(len(centres))[:, None]).astype(np.float32)
                    total += np.hstack([member.sum(1, keepdims=True), member @ found, member @ np.square(found)])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

        found = shares.mapInArrow(run, "total binary").collect()
        return sum((np.frombuffer(r["total"]).reshape(len(centres), -1) for r in found), np.zeros((len(centres), 1 + 2 * 256)))

    def settle(centres: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(turns):
            total = gather(centres)
            centres = np.where(total[:, :1] > 0, total[:, 1:257] / np.maximum(total[:, :1], 1), centres)
        return centres, total

    centres, total = settle(np.zeros((1, 256)), 1)
    while total.any() and len(centres) < CLASSES:
        spread = np.sqrt(np.maximum(total[:, 257:] / np.maximum(total[:, :1], 1) - np.square(centres), 0))
        apart = np.where(np.arange(256) == spread.argmax(1)[:, None], spread, 0)
        centres, total = settle(np.concatenate([centres - apart, centres + apart]), turns)
    return centres


def layout(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words as written, and how many each word has."""
    end = END.encode()
    written = [w if w == end else w + b" " for w in values]
    return np.frombuffer(b"".join(written), np.uint8), np.fromiter(map(len, written), np.int64, len(written))


def contexts(data: np.ndarray, sizes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Hashes of what each context sees before every byte; no context sees past the word's start."""
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    offsets = np.arange(len(data)) - starts
    salted = data.astype(np.uint64) + np.uint64(1)
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    seen, recent = {}, np.zeros(len(data), np.uint64)
    for back in range(1, max(b for b, _ in CONTEXTS) + 1):
        earlier = np.concatenate([np.zeros(back, np.uint64), salted])[:len(data)]
        recent = (recent + np.where(offsets >= back, earlier, np.uint64(0))) * multiplier
        seen[back] = recent + np.uint64(back)
    factors = np.cumprod(np.full(int(offsets.max(initial=0)) + 1, multiplier))
    summed = np.concatenate([[np.uint64(0)], np.cumsum(salted * factors[offsets])])
    seen[WORD_SO_FAR] = summed[:-1] - summed[starts]
    salt = np.uint64(0xC2B2AE3D27D4EB4F)
    told = {CLASSED: kinds // len(ENDINGS) + 1, FOLLOWING: kinds + CLASSES + 1}
    told = {k: np.repeat(v.astype(np.uint64) * salt, sizes) for k, v in told.items()}
    return np.stack([seen[back] + told[known] if known else seen[back] for back, known in CONTEXTS])


def slots(context: np.ndarray, salt: np.ndarray) -> np.ndarray:
    mixed = context + salt
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed >>= np.uint64(64 - SLOT_BITS)
    return mixed.view(np.int64)


def table_rows(seen: np.ndarray) -> np.ndarray:
    """For slots with counts of 0 and 1: the steps of both counts in one number."""
    step = np.searchsorted((STEPS[1:] + STEPS[:-1]) / 2, seen).astype(np.uint16).reshape(-1, 2)
    return step[:, 0] << 8 | step[:, 1]


def table_meanings() -> tuple[np.ndarray, np.ndarray]:
    """What a slot says, by its number: log odds of a 1, and the level of the total.

    The first row holds for all counts, the next two where one 0 or one 1 is left out.
    """
    none, ones = np.repeat(STEPS, 256), np.tile(STEPS, 256)
    pairs = np.array([(none, ones), (np.maximum(none - 1, 0), ones), (none, np.maximum(ones - 1, 0))])
    odds = np.log((pairs[:, 1] + 0.4) / (pairs[:, 0] + 0.4)).clip(-10.5, 10.5)
    return odds.astype(np.float32), np.minimum(np.ceil(np.log2(pairs.sum(1) + 1)), LEVELS - 1).astype(np.int8)


ODDS, LEVEL = table_meanings()


def inputs(values: list[bytes], kinds: np.ndarray, code: PrefixCode, table: np.ndarray,
           leave_out: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What each context says of every decision (log odds of a 1), the weight set, the bit, and where words start.

    With ``leave_out`` the contexts speak as if they had not seen this use of the word.
    """
    data, sizes = layout(values)
    found = contexts(data, sizes, kinds)
    byte, place = code.decisions(data)
    bit, salt = code.bit[place], code.salt[place]
    said = np.empty((len(CONTEXTS), len(place)), np.float32)
    gate = np.zeros(len(place), np.int8)
    row = (bit + np.int64(1)) << 16 if leave_out else 0
    for k, context in enumerate(found):
        slot = table.take(slots(context.take(byte), salt)).astype(np.int64)
        slot += row
        ODDS.take(slot, out=said[k], mode="clip")
        if k in GATED:
            gate = gate * np.int8(LEVELS) + LEVEL.take(slot)
    return said, gate, bit, np.searchsorted(byte, np.cumsum(sizes) - sizes)


def mixed(said: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    weights = weights.T.astype(np.float32)
    return sum(row * own.take(gate) for row, own in zip(said, weights)).clip(-14, 14)


def even_weights() -> tuple[np.ndarray, np.ndarray]:
    """Equal weights for every gate, and how firmly they are held: the curvature of the loss so far."""
    weights = np.full((GATES, len(CONTEXTS)), 1.2 / len(CONTEXTS))
    return weights, np.tile(np.eye(len(CONTEXTS)) * 10, (GATES, 1, 1))


def refine_weights(words_read: list[bytes], kinds: np.ndarray, code: PrefixCode, table: np.ndarray, weights: np.ndarray,
                   moved: np.ndarray, times: np.ndarray | None = None) -> None:
    """Read words of the table, each used ``times``, and move the weights of each set towards what came.

    A Newton step follows every block of words.  ``moved`` adds up the curvature
    of the loss, so a later block moves the weights by its share of all words read.
    """
    times = np.ones(len(words_read)) if times is None else times
    for start in range(0, len(words_read), BLOCK):
        said, gate, bits, first = inputs(words_read[start:start + BLOCK], kinds[start:start + BLOCK], code, table, True)
        share = 1 / (1 + np.exp(-mixed(said, gate, weights)))
        uses = np.repeat(times[start:start + BLOCK].astype(np.float32), np.diff(first, append=len(bits)))
        missed, bend = uses * (bits - share), uses * share * (1 - share)
        order = np.argsort(gate, kind="stable")
        edges = np.searchsorted(gate[order], np.arange(GATES + 1))
        said, missed, bend = said.take(order, axis=1), missed[order], bend[order]
        pull = np.zeros_like(weights)
        for g in np.flatnonzero(np.diff(edges)):
            own = slice(edges[g], edges[g + 1])
            pull[g] = said[:, own] @ missed[own]
            moved[g] += said[:, own] * bend[own] @ said[:, own].T
        weights += np.linalg.solve(moved, pull[..., None])[..., 0]


def learn_weights(counts: DataFrame, code: PrefixCode, table: Broadcast) -> np.ndarray:
    """Weights refined over all training words, in many tasks at once.

    Their average is taken; a task's weights count by the curvature of the loss that it found.
    """
    def run(batches):
        own, moved = even_weights()
        for values, kinds, n in _parts(batches):
            refine_weights(values, kinds, code, table.value, own, moved, n)
        yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()]), pa.array([moved.tobytes()])], names=["weights", "moved"])

    weights, total = even_weights()
    pulled = np.einsum("gij,gj->gi", total, weights)
    for row in counts.mapInArrow(run, "weights binary, moved binary").collect():
        moved = np.frombuffer(row["moved"]).reshape(total.shape)
        total += moved
        pulled += np.einsum("gij,gj->gi", moved, np.frombuffer(row["weights"]).reshape(weights.shape))
    return np.linalg.solve(total, pulled[..., None])[..., 0]


def word_bits(values: list[bytes], kinds: np.ndarray, code: PrefixCode, table: np.ndarray,
              weights: np.ndarray) -> np.ndarray:
    """log2 probability of every word in a text of its class, its closing space included."""
    if not values:
        return np.zeros(0)
    said, gate, bits, first = inputs(values, kinds, code, table)
    against = mixed(said, gate, weights) * (1 - 2 * bits).astype(np.float32)
    return -np.add.reduceat(np.log(1 + np.exp(against)), first, dtype=float) / math.log(2)


def numbered_words(texts: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """All words in order, then an end for each text: its text, its place among the different words, these, and its kind."""
    n = len(texts)
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    text_class = nearest(byte_shares(texts.cast(pa.binary()).to_pylist()), centres)
    owner, every = words(texts)
    position, distinct = numbered(pa.concat_arrays([every, pa.array([END] * n, every.type)]))
    del texts, every
    last = pc.utf8_slice_codeunits(distinct, -1)
    ends = np.where(pc.is_in(last, pa.array([".", "!", "?", ":"], last.type)).to_numpy(zero_copy_only=False), SENTENCE, OTHER).astype(np.int8)
    said = ends[position[:len(owner)]]
    before = np.full(len(position), NO_WORD, np.int8)
    follows = np.flatnonzero(owner[1:] == owner[:-1])
    before[follows + 1] = said[follows]
    final = np.flatnonzero(np.diff(owner, append=-1))  # the last word of every text that has one
    before[len(owner) + owner[final]] = said[final]
    owner = np.concatenate([owner, np.arange(n)])
    return owner, position, distinct, text_class.astype(np.int16)[owner] * len(ENDINGS) + before


def word_blocks(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """An inverted index in blocks of documents: which documents of a block hold a word, and how often.

    One row per block, word and kind, numbered by ``rank``; ``trained`` counts its
    uses in training documents.  One more row per block, of rank -1, lists its
    documents by ``keys`` and, word after word, the documents that use it.
    """
    def run(batches):
        task, none = TaskContext.get().partitionId(), [None]
        for number, batch in enumerate(slices(batches, "text", 16 << 20)):
            n = batch.num_rows
            owner, position, distinct, kind = numbered_words(batch["text"], centres)
            # one number for word, kind and document
            cells = position.astype(np.int64)
            cells *= KINDS
            cells += kind
            cells *= n
            cells += owner
            del owner, position, kind
            cells.sort()
            start = np.flatnonzero(np.diff(cells, prepend=-1))
            times = np.diff(start, append=len(cells))
            pair, doc = np.divmod(cells[start], n)
            del cells, start
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            word, kind = np.divmod(pair[first], KINDS)
            training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            uses = np.add.reduceat(times * training[doc], first)
            lists = batch["key"].to_numpy(), doc.astype(np.uint16), times.astype(np.uint32), np.diff(first, append=len(pair)).astype(np.uint16)
            rows = len(first)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(rows + 1, task << 32 | number)), pa.array(np.arange(-1, rows, dtype=np.int32)),
                pa.concat_arrays([pa.array(none, distinct.type), distinct.take(pa.array(word))]),
                *(pa.array(np.append(0, values).astype(np.int64)) for values in (kind, uses)),
                *(pa.array([values.tobytes(), *none * rows], pa.binary()) for values in lists),
            ], names=["block", "rank", "word", "kind", "trained", "keys", "docs", "times", "sizes"])
        pa.default_memory_pool().release_unused()  # the worker lives on through later stages

    return docs.select("key", "text", "held_out").mapInArrow(
        run, "block long, rank int, word string, kind long, trained long, keys binary, docs binary, times binary, sizes binary")


def document_sums(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Per document key: n_tokens, n_known, and sums over its tokens of log10(count + 1) and of the model's bits.

    Only the words of a block travel to their counts; what comes back in order
    of rank meets the block's lists.
    """
    lists = ["keys", "docs", "times", "sizes"]
    met = blocks.where("rank >= 0").select("block", "rank", "word", "kind").join(counts.hint("merge"), ["word", "kind"]).select(
        "block", "rank", "n", "bits", *[F.lit(None).cast("binary").alias(c) for c in lists])
    own = blocks.where("rank < 0").select("block", "rank", F.lit(0).cast("long").alias("n"), F.lit(0.0).cast("float").alias("bits"), *lists)

    def sums(head, parts):
        keys, doc, times, sizes = (np.frombuffer(head[c].as_py(), kind) for c, kind in zip(lists, (np.int64, np.uint16, np.uint32, np.uint16)))
        count, bits = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        # a word of all 65,536 documents would have size 0, but a block holds half as many
        count, bits = np.repeat(count, sizes), np.repeat(bits, sizes)
        found = [np.bincount(doc, value, len(keys)) for value in (times, times * (count > 0), times * np.log10(count + 1.0), times * bits.astype(float))]
        return pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(f.astype(np.int64)) for f in found[:2]), *map(pa.array, found[2:])],
                                          names=["key", "n_tokens", "n_known", "log_counts", "bits"])

    def run(batches):
        head, parts = None, []
        for batch in batches:
            count, bits = batch["n"].to_numpy(), batch["bits"].to_numpy()
            edges = [*np.flatnonzero(batch["rank"].to_numpy() < 0).tolist(), batch.num_rows]
            parts.append((count[:edges[0]], bits[:edges[0]]))
            for a, b in zip(edges, edges[1:]):
                if head:
                    yield sums(head, parts)
                head, parts = {c: batch[c][a] for c in lists}, [(count[a + 1:b], bits[a + 1:b])]
        if head:
            yield sums(head, parts)

    return (met.union(own).repartition("block").sortWithinPartitions("block", "rank")
            .mapInArrow(run, "key long, n_tokens long, n_known long, log_counts double, bits double"))


def _parts(batches, rows: int = BLOCK):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part["word"].cast(pa.binary()).to_pylist(), part["kind"].to_numpy(), part["n"].to_numpy().astype(np.float64)


def learn_code(counts: DataFrame) -> PrefixCode:
    """The prefix code of the bytes as often as the training texts use them."""
    def run(batches):
        total = np.zeros(256)
        for values, _, n in _parts(batches):
            data, sizes = layout(values)
            total += np.bincount(data, np.repeat(n, sizes), 256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], names=["byte", "n"])

    found = counts.mapInArrow(run, "byte long, n double").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(256)
    for row in found:
        total[row["byte"]] = row["n"]
    return PrefixCode(total)


def count_contexts(values: list[bytes], kinds: np.ndarray, n: np.ndarray, code: PrefixCode, seen: np.ndarray) -> None:
    """Add to ``seen`` the cells (slot and bit) that the words lead to, each word ``n`` times."""
    data, sizes = layout(values)
    byte, place = code.decisions(data)
    weight = np.repeat(n, sizes)[byte].astype(np.float32)
    for context in contexts(data, sizes, kinds):
        np.add.at(seen, slots(context[byte], code.salt[place]) * 2 + code.bit[place], weight)


def learn_table(counts: DataFrame, code: PrefixCode) -> np.ndarray:
    """For every slot how often a 0 and a 1 came, as in :func:`table_rows`; 0 if unseen."""
    width = 2 << CHUNK_BITS

    def run(batches):
        seen = np.zeros(2 << SLOT_BITS, np.float32)
        for part in _parts(batches):
            count_contexts(*part, code, seen)
        for chunk, part in enumerate(seen.reshape(-1, width)):
            used = part > 0
            if used.any():
                # three digits are enough, and the square root keeps large counts in range
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([np.packbits(used).tobytes()]), pa.array([np.sqrt(part[used]).astype(np.float16).tobytes()])],
                    names=["chunk", "used", "seen"])

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(width)
        for used, seen in zip(table["used"].to_pylist(), table["seen"].to_pylist()):
            total[np.unpackbits(np.frombuffer(used, np.uint8)) > 0] += np.frombuffer(seen, np.float16).astype(float) ** 2
        return pa.table({"chunk": table["chunk"][:1], "rows": [table_rows(total).tobytes()]})

    # every task sends a table of its own, so few tasks read many words each
    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, counts.count() // TABLE_WORDS)
    partial = counts.coalesce(tasks).mapInArrow(run, "chunk long, used binary, seen binary")
    merged = partial.groupBy("chunk").applyInArrow(merge, "chunk long, rows binary").collect()
    table = np.zeros(1 << SLOT_BITS, np.uint16)
    for row in merged:
        table[row["chunk"] << CHUNK_BITS:(row["chunk"] + 1) << CHUNK_BITS] = np.frombuffer(row["rows"], np.uint16)
    return table


def score_documents(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every text with the model and a unigram baseline, both learned outside the held-out fold.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score, score (log10 probabilities of the
    text) and bits_per_byte of the model.  A null or empty text is one end.
    A row without a doc_id belongs to the training documents.  Repeated rows stay
    repeated and count as often.  An empty table gives an empty result; without
    training documents every token is unknown.
    """
    fold = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held_out, F.lit(False))
    text = F.coalesce("text", F.lit(""))
    given = docs.select("doc_id", text.alias("text"), fold.alias("held_out"), F.xxhash64("doc_id", text).alias("key"))
    centres = learn_classes(given.where("not held_out"))
    blocks = snapshot(word_blocks(given, centres), "word_blocks", compression="zstd")
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("trained"))) for k in range(KINDS)]
    # in a fixed order that has nothing to do with the words, since the weights are refined along it
    counts = snapshot(blocks.where("rank >= 0").groupBy("word").agg(
        F.sum("trained").alias("trained"), F.array(*by_kind).alias("by_kind")).sortWithinPartitions(F.xxhash64("word")), "word_counts", compression="zstd")
    n, v = counts.where("trained > 0").agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")).first()

    # a kind in which the word is never used has no count there
    used = counts.select("word", "trained", F.posexplode("by_kind").alias("kind", "n")).where("n is not null").select(
        "word", F.col("kind").cast("long").alias("kind"), "trained", "n")
    code = learn_code(used.where("n > 0"))
    table = docs.sparkSession.sparkContext.broadcast(learn_table(used.where("n > 0"), code))  # sent once for all that follows
    weights = learn_weights(used.where("n > 0"), code, table)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                bits = word_bits(part["word"].cast(pa.binary()).to_pylist(), part["kind"].to_numpy(), code, table.value, weights)
                yield pa.RecordBatch.from_arrays([part["word"], part["kind"], part["trained"], pa.array(bits.astype(np.float32))],
                                                 names=["word", "kind", "n", "bits"])

    spelled = used.select("word", "kind", "trained").mapInArrow(run, "word string, kind long, n long, bits float")
    sums = document_sums(blocks, spelled).dropDuplicates(["key"])
    sized = given.select("doc_id", "key", "held_out", F.octet_length("text").alias("n_bytes"))
    bits = F.col("bits") - math.log2(len(centres))  # naming the class of the text
    return sized.join(sums, "key").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(n)).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"),
        (bits * math.log10(2)).alias("score"),
        F.when(F.col("n_bytes") > 0, -bits / F.col("n_bytes")).alias("bits_per_byte"))
