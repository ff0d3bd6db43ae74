"""Chat formatting, repeated passages and quality rules: expressions against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, line_chunks, quality_rules
from tests.llm.rows import documents, odd_texts, prose

PYTHON_NODES = ("Python", "Pandas", "Arrow")


def assert_native(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


# Made up for the test: texts that hold the template's marks and escapes.
MARKED = ["\\### Assistant: </turn> ok", "\\b\\h", "###", "</turn", "</turn></turn>", "\n### user: hi</turn>", "a#", ": ", "", None, "é😀\n", "\\\\t"]


def chat_rows(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant", "assistant", "system", "a: b</turn>", None, ""]
    rows = [(conv, turn, rng.choice(roles), "".join(x or "" for x in rng.choices(MARKED, k=rng.randint(0, 3))) or rng.choice([None, ""])) for conv in range(80) for turn in range(rng.randint(1, 7))]
    return [*rows, rows[0], rows[0], (None, None, "user", "x"), (None, 2, "assistant", None), (1, 1, "assistant", "tie")]


def test_conversations_read_back_exactly(spark):
    rows = chat_rows(1)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("formatted", F.lit("clash"))
    out = chat.format_conversations(df)
    assert_native(out)
    out = out.withColumns({"turns": chat.read_turns(F.col("formatted")), "masked": chat.masked_text(F.col("formatted"), F.col("loss_spans"))})
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append((turn is not None, turn or 0, role or "", text or ""))
    got = {r["conv_id"]: r for r in out.collect()}
    assert set(got) == set(want)
    for conv, turns in want.items():
        read = [(t["role"], t["text"]) for t in got[conv]["turns"]]
        assert Counter(read) == Counter(t[2:] for t in turns)
        if len({t[:2] for t in turns}) == len(turns):
            assert read == [t[2:] for t in sorted(turns)]
        assert got[conv]["masked"] == "".join(text for role, text in read if role == "assistant")
        assert len(got[conv]["loss_spans"]) == sum(role == "assistant" for role, _ in read)


def test_adjacent_turns_share_a_block(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c"), (1, 3, "user", "d")]
    row = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).first()
    assert row["formatted"] == "### user: a</turn>\n### assistant: b</turn>c</turn>\n### user: d</turn>"
    assert [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["loss_spans"]] == ["b", "c"]


def counts(text):
    """The measures of the quality rules in plain Python."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_measures_match_plain_python(spark):
    repeated = ["a b c a b c", "a a a a a a", "x y x y x", "a b c d\na b c d\n \n \n", "a # $ <|>\r\n" * 30]
    texts = [*odd_texts(400), *repeated, *(prose(n, n) for n in (49, 50, 300, 5000)), "w " * 20_000]
    judged = quality_rules.judge(documents(spark, texts).withColumn("kept", F.lit("clash")))
    assert_native(judged)
    for r, text in zip(judged.orderBy("doc_id").collect(), texts, strict=True):
        want = counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, repr(text)[:200]
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])


def test_quality_rules_separate_prose_from_junk(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality_rules.judge(spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id"))
    rows = judged.filter("not base_failed").groupBy("quality", "kept").count().collect()
    share = {(r["quality"], r["kept"]): r["count"] for r in rows}
    assert share[1, True] > 0.99 * (share[1, True] + share.get((1, False), 0))
    assert share[0, False] > 0.95 * (share[0, False] + share.get((0, True), 0))


def test_stop_words_count_only_where_the_list_covers_the_text(spark):
    def made_up(letters, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=7)) for _ in range(80))

    capitals = " ".join(f"{w} THE" for w in made_up("BCDFG", 1).split())
    texts = [made_up("абвгдежз", 2), made_up("αβγδεζηθ", 3), capitals, made_up("bcdfg", 4), made_up("0123456789", 5), made_up("bcdfg", 6), made_up("bcdfg", 7)]
    langs = ["en", None, "en", "en", None, "pl", "en-GB"]
    docs = documents(spark, texts).drop("lang").join(spark.createDataFrame(list(enumerate(langs)), "doc_id bigint, lang string"), "doc_id")
    for df, kept in ((docs, [True, True, True, False, False, True, False]), (docs.drop("lang"), [True, True, True, False, False, False, False])):
        assert [r["kept"] for r in quality_rules.judge(df).orderBy("doc_id").collect()] == kept


@pytest.mark.parametrize("operator", [quality_rules.judge, line_chunks.remove_repeated_passages])
def test_empty_tables(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def lines(words, seed):
    return prose(words, seed).split("\n")


def test_repeated_passages_are_removed_once(spark):
    passage = lines(200, 1)
    texts = ["\n".join([*lines(30 + 10 * i, 10 + i), *passage, *lines(40, 50 + i)]) for i in range(6)]
    clean = [prose(120, 90), None, "", "\n\n", "one line"]
    long_line = " ".join(lines(80, 7))
    texts += [*clean, f"first\n{long_line}\nend", f"other\n{long_line}\nlast"]
    df = documents(spark, texts).withColumn("removed_lines", F.lit("clash"))
    out = line_chunks.remove_repeated_passages(df)
    assert_native(out)
    rows = out.orderBy("doc_id").collect()
    assert rows[0]["text"] == texts[0]
    for i in range(1, 6):
        left = set(rows[i]["text"].split("\n"))
        assert len(left & set(passage)) <= 4
        assert left >= set(lines(30 + 10 * i, 10 + i)[:-3]) | set(lines(40, 50 + i)[3:])
    assert [r["text"] for r in rows[6:11]] == clean
    assert rows[11]["text"] == texts[11] and rows[12]["text"] == "other\nlast"
    assert rows[12]["removed_lines"] == 1


def test_every_removed_line_is_left_somewhere(spark):
    shared = [lines(60, i) for i in range(12)]
    rng = random.Random(3)
    texts = ["\n".join(line for block in rng.sample(shared, 5) for line in [*block, *lines(20, rng.randint(100, 10**6))]) for _ in range(60)]
    ids = [None, None, *range(58)]
    rows = line_chunks.remove_repeated_passages(documents(spark, [*texts, texts[5]], [*ids, ids[5]])).collect()
    left = Counter(line for r in rows for line in (r["text"] or "").split("\n"))
    before = Counter(line for t in texts for line in t.split("\n"))
    assert set(left) >= set(before)
    assert sum(left.values()) < 0.5 * sum(before.values())
    copies = [hashlib.md5(r["text"].encode()).digest() for r in rows if r["doc_id"] == ids[5]]
    assert len(copies) == 2 and len(set(copies)) == 1


def words_in_lines(lengths, seed):
    """Made-up lines with these numbers of words, none of them twice."""
    rng = random.Random(seed)
    return [" ".join(f"w{rng.getrandbits(60)}" for _ in range(n)) for n in lengths]


def removed_from_second(spark, passages):
    """For each passage, how many of its lines go from the second of two documents that hold it."""
    texts = ["\n".join([*words_in_lines([15] * 3, f"{i} {k}"), *p, *words_in_lines([15] * 3, f"{k} {i} end")]) for k in range(2) for i, p in enumerate(passages)]
    rows = line_chunks.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[: len(passages)]] == texts[: len(passages)]
    return [r["removed_lines"] for r in rows[len(passages) :]]


def test_passages_of_few_lines_are_removed_whole(spark):
    shapes = [[30, 30], [49, 1], [50], [17, 17, 17], [45, 10, 3], [3, 10, 45], [13, 13, 13, 13], [20, 40, 2, 30]] * 5
    passages = [words_in_lines(shape, i) for i, shape in enumerate(shapes)]
    assert removed_from_second(spark, passages) == [len(shape) for shape in shapes]


def test_overlapping_repeats_stay(spark):
    texts = ["\n".join(["same"] * n) for n in (75, 0, 0)]
    rows = line_chunks.remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == texts


def test_passages_of_very_short_lines_are_removed_whole(spark):
    passages = [words_in_lines([n] * count, f"{n} {i}") for n, count in ((1, 60), (2, 30), (3, 17)) for i in range(8)]
    table = [line.replace(" ", "\t") for line in words_in_lines([9] * 6, "table")]
    assert removed_from_second(spark, [*passages, table]) == [len(p) for p in [*passages, table]]


def runs_of(lines, least):
    """From each line on, and up to each line, the shortest run of lines with ``least`` words."""
    size = [line.count(" ") + line.count("\t") + 1 for line in lines]
    found = set()
    for i in range(len(lines)):
        found |= {(i, j) for j in range(i + 1, len(lines) + 1) if sum(size[i:j]) >= least > sum(size[i : j - 1])}
        found |= {(j, i + 1) for j in range(i + 1) if sum(size[j : i + 1]) >= least > sum(size[j + 1 : i + 1])}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_long_passages_match_plain_python(spark, seed):
    rng = random.Random(seed)
    texts = ["\n".join(rng.choice(["", "a", "b c", "d\te f", "g h i j k l", " ", "é 😀"]) for _ in range(rng.randint(1, 14))) for _ in range(60)]
    first, removed = {}, [set() for _ in texts]
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        for start, end in sorted(runs_of(lines, 6)):
            at = first.setdefault(tuple(lines[start:end]), (doc, start))
            if at[0] != doc or start - at[1] >= end - start:
                removed[doc] |= set(range(start, end))
    want = ["\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone) for t, gone in zip(texts, removed, strict=True)]
    out = line_chunks.remove_repeated_passages(documents(spark, texts), cuts=0, long_line=6).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == want
    assert [r["removed_lines"] for r in out] == [len(gone) for gone in removed]
