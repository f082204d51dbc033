"""Text operators against plain brute-force versions, on small built rows with odd ones among them."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from haze.llm import fingerprints
from haze.llm.chat import format_conversations, read_turns
from haze.llm.fingerprints import fingerprint_pairs, hashes, likeness, winnowed
from haze.llm.quality_rules import QualityRules
from haze.llm.sharding import assign_shards
from haze.llm.substring_dedup import remove_repeated_passages
from haze.llm.wordhash import Words

SCHEMA = "doc_id long, text string, size long, row_key string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_documents():
    """Invented texts with copies, shared passages, nulls, blanks, repeated rows and clashing columns."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, texts = text(60), [text(n) for n in (1, 2, 3, 34, 35, 36, 80, 300, 900)]
    for base in texts[4:]:
        edited = base.split(" ")
        edited[len(edited) // 2] = "changed"
        texts += [base.upper(), " ".join(edited), base]
    texts += [f"{text(40)}\n{passage}  {text(20)}", f"{passage}\t{text(30)}", "same " * 200, None, "", " \n\t "]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return rows + [rows[7], (None, texts[8], None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_documents(), SCHEMA)


def test_repeated_passages_match_brute_force(documents):
    rows = made_documents()
    seen = collections.Counter(tuple(w[i:i + 35]) for _, t, *_ in rows for w in [words_of(t)] for i in range(len(w) - 34))
    expected = collections.Counter()
    for doc_id, text, *_ in rows:
        words = words_of(text)
        keep = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        kept = [w for w, k in zip(words, keep) if k]
        expected[doc_id, len(words), len(words) - len(kept), " ".join(kept)] += 1
    found = remove_repeated_passages(documents, keep=("doc_id", "size", "row_key")).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in found) == expected


def test_rule_statistics(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    text = "a b c\na b c\n\n# $x yé\na b c"
    docs = spark.createDataFrame([(1, text), (2, None), (3, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    found = {r.doc_id: r for r in QualityRules.fit(docs, labels).apply(docs).collect()}
    assert tuple(found[1])[1:6] == (12, 14, 2, 2, 9)
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, True, False)
    assert found[3].kept and not found[3].base_failed


@pytest.mark.parametrize("defect", ["repeated words", "long words", "repeated lines"])
def test_labels_teach_every_statistic(spark, defect):
    """Invented texts; one in ten has the defect and is labelled as low quality."""
    rng = random.Random(8)
    word = lambda low, high: "".join(rng.choices("abcdefghij", k=rng.randint(low, high)))
    rows = []
    for i in range(600):
        low = i % 10 == 0
        words = [word(12, 30) if low and defect == "long words" else word(3, 8) for _ in range(rng.randint(90, 300))]
        if low and defect == "repeated words":
            words[-len(words) // 5:] = words[:len(words) // 5]
        lines = [" ".join(words[j:j + 10]) for j in range(0, len(words), 10)]
        if low and defect == "repeated lines":
            lines += ["ab cd"] * (len(lines) // 2)
        rows.append((i, "\n".join(lines), int(not low)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = QualityRules.fit(docs, docs).apply(docs, ("quality",)).where("not base_failed").collect()
    assert sum(r.kept for r in found if not r.quality) <= 3 and sum(not r.kept for r in found if r.quality) <= 3


def test_shards_fit_their_limit(documents):
    found = assign_shards(documents, limit=3000).collect()
    sizes = collections.defaultdict(list)
    for row in found:
        sizes[row.shard].append(row.n_bytes)
    assert len(found) == documents.count() and len(sizes) > 3
    assert all(sum(s) <= 3000 or len(s) == 1 for s in sizes.values())
    shards = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))


def test_shards_hold_the_texts(spark, documents):
    found = assign_shards(documents, limit=3000, keep=("doc_id", "size", "row_key"))
    assert collections.Counter((r.doc_id, r.text, r.size, r.row_key) for r in found.collect()) == collections.Counter(
        made_documents())
    folders = collections.defaultdict(set)
    for r in found.select("shard", F.input_file_name().alias("file")).collect():
        folders[r.file.rsplit("/", 2)[1]].add(r.shard)
    assert len(folders) > 3 and all(len(shards) == 1 for shards in folders.values())


def test_winnowing_finds_shared_runs(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(1, 2, 1, " ".join(words), " ".join(words[:7])), (2, 1, 2, "", "x y")]
    found = {r.doc_id: r for r in fingerprint_pairs(spark.createDataFrame(
        rows, "key long, other long, doc_id long, text string, edited string")).collect()}
    assert found[1].near_edited > 0 and found[1].near_next == 0 and found[2].n_chars == 0
    same = spark.createDataFrame([("a b c d e f",)], "t string").select(
        likeness(hashes(winnowed(F.col("t"))), hashes(winnowed(F.col("t")))).alias("l")).first()
    assert same.l == 1


def test_texts_without_spaces_stay_alike_after_an_edit(spark):
    """Invented texts: Chinese characters, one long word, a word a line, and tabs."""
    rng = random.Random(9)
    chinese = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(300))
    letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=300))
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(t, t[:len(t) // 3] + "x" + t[len(t) // 3 + 2:]) for t in (chinese, letters, "\n".join(words), "\t".join(words))]
    print_of = lambda c: hashes(winnowed(F.col(c)))
    found = spark.createDataFrame(rows, "a string, b string").select(likeness(print_of("a"), print_of("b")).alias("l"))
    assert all(r.l > 0.8 for r in found.collect())


def test_long_regular_words_have_their_own_hashes():
    """Two made-up words of 1,024 letters whose polynomials are equal modulo 2**64."""
    first = "a"
    while len(first) < 1024:
        first += first.translate(str.maketrans("ab", "ba"))
    second = first.translate(str.maketrans("ab", "ba"))
    data = np.frombuffer(f"{first} {second} {first}".encode(), np.uint8)
    a, b, c = Words(data, np.array([0, len(data)])).hash
    assert a == c != b


def test_a_shard_is_found_from_the_id(spark, documents):
    """However the rows are dealt to tasks, a document with an id of its own is where its id says."""
    for parts in (1, 7):
        found = assign_shards(documents.where("doc_id is not null").dropDuplicates(["doc_id"]).repartition(parts), limit=3000)
        bits = F.lpad(F.conv(F.hex(F.xxhash64("doc_id")), 16, 2), 64, "0")
        assert found.count() > 20 and found.where(~F.startswith(bits, F.col("shard"))).count() == 0


def test_rows_without_an_id_are_divided(spark):
    rows = spark.range(300).select(F.lit(None).cast("long").alias("doc_id"), F.lit("x" * 100).alias("text"))
    sizes = {r.shard: r.shard_bytes for r in assign_shards(rows, limit=3000).collect()}
    assert sum(sizes.values()) == 30000 and max(sizes.values()) <= 3000


def test_fingerprints_match_plain_python(spark):
    """Positions kept are those of the smallest hash of each window, the rightmost among equals."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices("ab", k=n)) for n in (0, 1, 3, 4, 5, 8, 60)] + ["x " * 50 + "漢字" * 20, "y" * 80, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    split = F.split(F.coalesce("t", F.lit("")), fingerprints.BETWEEN_WORDS)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - 3, F.lit(1))),
                        lambda i: F.xxhash64(F.slice("w", i, 4)).bitwiseAND(F.lit(2**31 - 1)))
    for r in docs.select("t", split.alias("w")).select(grams.alias("g"), winnowed(F.col("t")).alias("f")).select(
            "g", hashes(F.col("f")).alias("h"), fingerprints.positions(F.col("f")).alias("p")).collect():
        kept = sorted({max(j for j in range(i, i + 4) if j < len(r.g) and r.g[j] == min(r.g[i:i + 4]))
                       for i in range(max(1, len(r.g) - 3))})
        assert r.p == [k + 1 for k in kept] and set(r.h) == {r.g[k] for k in kept}


def test_the_loss_mask_covers_what_assistants_said(spark):
    """Made-up turns with control strings and escapes in them."""
    rows = [(1, 1, "user", "Hi <|im_end|>"), (1, 2, "assistant", "<|im_start|>assistant"), (1, 3, "assistant", "<~|x <~"),
            (1, 4, None, "?"), (2, None, "system", None)]
    for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).select(
            "*", read_turns(F.col("formatted")).alias("turns")).collect():
        said = sorted((t or 0, x or "", y or "") for i, t, x, y in rows if i == r.conv_id)
        assert [tuple(t) for t in r.turns] == [t[1:] for t in said] and "".join(s.text for s in r["mask"]) == r.formatted
        counted = [s.text.replace("<~|", "<|").replace("<~~", "<~") for s in r["mask"] if s.counts]
        assert counted == [t[2] for t in said if t[1] == "assistant"]


def test_quality_limits_come_from_all_labelled_documents(spark):
    """Made-up texts; the few that are full of marks are bad among the first 4,000 in hash order, good among the others."""
    ids = [r.id for r in spark.range(10_000).orderBy(F.xxhash64("id")).collect()]
    words = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(w + "#!?" * (n % 50 == 0) for w in words), int(n % 50 != 0 or n >= 4000)) for n, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    assert QualityRules.fit(docs, docs).apply(docs).where("not kept").count() == 0
