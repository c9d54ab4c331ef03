"""Chat formatting, repeated runs and spelling groups against plain calculations."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchcredit.llm import chat_format, repeated_runs, spelling_groups

# Made-up chat turns: marks inside texts, tied and repeated rows, nulls, neighbours of one role.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|im_end|> <\\|x|> <\\\\|"), (1, 2, "user", "a second one<"),
    (1, 3, "assistant", "|>Hello<|im_next|>"), (1, 4, "assistant", ""), (1, 5, "assistant", "More \\ <|im_start|>user"),
    (2, None, None, None), (2, 0, "assistant", None), (3, 1, "us<|im_sep|>er\n", "x"), (3, 1, "user", "same"), (3, 1, "user", "same"),
    (None, 0, "user", "no id"), (4, 2, "assistant", "last \U0001f600"), (4, 1, "user", "first"),
]


def test_turns_survive_formatting(spark):
    rows = [(*t, 5, "x") for t in TURNS]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int, blocks string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv, row in found.items():
        order = sorted([(t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv])
        listed = "".join(f"{role}\n{text}\n" for _, _, role, text in order)
        learned = "".join(text for _, _, role, text in order if role == "assistant")
        assert row.n_turns == len(order)
        assert row.turns_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_neighbours_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame(TURNS[:6], "conv_id long, turn long, role string, text string")
    blocks = chat_format.merged_turns(turns).first().blocks
    assert [(b.role, len(b.texts)) for b in blocks] == [("system", 1), ("user", 2), ("assistant", 3)]
    text = chat_format.format_conversations(turns).select(chat_format.training_text("segments")).first()[0]
    assert text.count("<|im_start|>") == text.count("<|im_end|>") == 3
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0
    assert "Python" not in chat_format.conversation_digests(turns)._jdf.queryExecution().toString()


def plain_runs(words, least):
    """Every maximal stretch for every period, the smallest period of each stretch kept."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab", max_size=70), max_size=4), st.integers(2, 12))
def test_runs_of_short_alphabets(texts, least):
    words = [[c.encode() for c in text] for text in texts]
    assert repeated_runs.periodic_runs(words, least) == [plain_runs(w, least) for w in words]


def test_runs_of_long_texts():
    rng = random.Random(5)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 700:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    phrase = [b"%d" % rng.randrange(50) for _ in range(90)]
    texts = [[c.encode() for c in fibonacci[-1]], phrase * 7 + phrase[:40] + [b"end"], [b"x"] * 900, phrase,
             [b"%d" % rng.randrange(3) for _ in range(1500)]]
    assert repeated_runs.periodic_runs(texts, 12) == [plain_runs(t, 12) for t in texts]
    assert repeated_runs.periodic_runs([[b"x"] * 200_000], 12) == [[(0, 200_000, 1)]]


def test_collapsed_texts(spark):
    rows = [(1, None), (2, " \t\n"), (3, "one two three"), (4, "go " * 40 + "stop"), (4, "go " * 40 + "stop"),
            (5, "x y\x0bz " + "a b c d e f g " * 3 + "tail")]
    docs = spark.createDataFrame([(*r, 1, "r") for r in rows], "doc_id int, text string, words int, runs string")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in repeated_runs.collapse_runs(docs).collect())
    assert found == [(1, [], ""), (2, [], ""), (3, [], "one two three"), (4, [(0, 40, 1)], "go stop"), (4, [(0, 40, 1)], "go stop"),
                     (5, [(2, 21, 7)], "x y z a b c d e f g tail")]
    digests = {r.doc_id: r for r in repeated_runs.run_digests(docs).collect()}
    assert (digests[4].n_runs, digests[4].start, digests[4].length, digests[4].period, digests[4].exponent_milli) == (1, 0, 40, 1, 40_000)
    assert digests[3].length is None and digests[3].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert repeated_runs.run_digests(docs.limit(0)).count() == 0


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def counted():
    rng = random.Random(3)
    words = Counter({"separate": 5000, "seperate": 300, "seperat": 20, "seperrat": 2, "lonelyée": 7, "lonelyèe": 7, "aaaaaaa": 50,
                     "aaaaaaaa": 5, "aaaaaaaaa": 5})
    for _ in range(400):
        words["".join(rng.choice("abeß÷") for _ in range(rng.randrange(5, 8)))] += rng.choice((1, 3, 40))
    return words


def test_spelling_groups_equal_all_pairs(spark, counted):
    words = spark.createDataFrame(list(counted.items()), "word string, n long")
    expected = {}
    for a, n in counted.items():
        others = [(-m, b) for b, m in counted.items() if near(a, b)]
        top = min(others, default=(0, None))
        expected[a] = (n, len(others), top[1] if -top[0] >= 10 * n else None)
    found = {r.word: r for r in spelling_groups.group_spellings(words).collect()}
    assert {w: (r.n, r.n_near, r.form) for w, r in found.items()} == expected
    for word, row in found.items():
        root = word
        while expected[root][2]:
            root = expected[root][2]
        assert row.root == root and row.form_n == (counted[row.form] if row.form else None)
    assert found["seperrat"].root == "separate"


def test_vocabulary(spark):
    texts = [None, "", "Letters LETTERS letters-x", "Étudesé Étudesé İstanbul words中Letters", "one1letter onlyonce"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in spelling_groups.vocabulary(docs).collect()}
    assert found == {"letters": 4, "Étudesé": 2}
    assert spelling_groups.group_spellings(spelling_groups.vocabulary(docs.limit(0))).count() == 0
