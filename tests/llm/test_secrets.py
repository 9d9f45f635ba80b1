"""Secret scans over texts with credentials that are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import string

from tallyfold.llm.secret_formats import Automaton, document_secrets, find_secrets, learn_formats
from tallyfold.session import table_path
from tests.llm.rows import ODD_TEXTS, documents

draw = random.Random(9)


def made_up(symbols: str, length: int) -> str:
    return "".join(draw.choices(symbols, k=length))


def made_up_key() -> str:
    """An invented format: a prefix, then 30 letters and digits."""
    return "zq_" + made_up(string.ascii_letters + string.digits, 30)


def test_known_patterns(spark, tmp_path):
    key, digest = "AKIA" + made_up(string.ascii_uppercase, 16), made_up("0123456789abcdef", 40)
    texts = [f"é😀 PassWord : 'hunter22' {key}", f'token="{digest}"', "token=short secret: token : abcdefgh", "AKIA123", None, "paſsword=abcdefgh", digest[:23]]
    spans = [["assign:3:23", "access:25:45"], ["assign:0:47", "hex:7:47"], [], [], [], [], []]
    documents(spark, texts).write.parquet(table_path(str(tmp_path), "documents"))
    found = {r["doc_id"]: r for r in document_secrets(spark, str(tmp_path)).collect()}
    for i, expected in enumerate(spans):
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest(), found[i]
        assert found[i]["spans"] == ",".join(expected)
    assert (found[1]["n_assign"], found[1]["n_access"], found[1]["n_hex"]) == (1, 0, 1)


def test_formats_are_recognised_without_a_name_beside_them(spark):
    ordinary = [form for i in range(200) for form in (made_up(string.digits, 16), f"www.example.com/{made_up('aeimnrst', 6)}/today",
                                                      made_up("aeinorstlm", 18), f"2024-10-{i % 30 + 1}-12-30-{i % 60}")]
    labelled = [f"token = {made_up_key()} and {draw.choice(ordinary)}" for _ in range(200)]
    held_out = [f"see {made_up_key()} there" for _ in range(50)]
    docs = documents(spark, [*ODD_TEXTS, *labelled, *held_out, *(f"see {word} there" for word in ordinary)])
    rows = find_secrets(docs, learn_formats(docs)).orderBy("doc_id").collect()
    kinds = [[s["kind"] for s in r["secrets"]] for r in rows]
    first, last = len(ODD_TEXTS) + 200, len(ODD_TEXTS) + 250
    assert sum(k == ["format"] for k in kinds[first:last]) >= 45
    assert not any("format" in k for k in kinds[:first] + kinds[last:])
    assert rows[0]["component_id"] == "own"
    assert learn_formats(docs.limit(0)) is None


def test_automaton_merges_alike_states_and_adds_up():
    examples = ["00" + "a" * (i % 7) for i in range(700)]
    automaton = Automaton(examples)
    assert len(automaton.passed) < 10
    for passed, ended, counts in zip(automaton.passed, automaton.ended, automaton.counts):
        assert passed == ended + sum(counts.values())
    assert automaton.log_likelihood("00aaa") > automaton.log_likelihood("0a0aa")
