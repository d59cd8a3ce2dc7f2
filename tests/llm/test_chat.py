"""The template language, and conversations read back from their formatted text."""

import hashlib

import pytest

from revstream.llm import chat_format as C
from revstream.llm import chat_template as T


def render(source, messages=()):
    return "".join(f"[{p[0]}]" if p[1] else p[0] for p in T.compile_template(source)(messages) if p)


def test_language():
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", " yo ")]
    assert render("a{{ 'b' + \"c\" | upper }}{% if 'x' == 'y' %}no{% elif not 'x' == 'y' %}d{% else %}no{% endif %}") == "abCd"
    assert render("{% for m in messages %}{% if loop.first %}^{% endif %}{{ m.role }}:{% generation %}{{ m.text | trim }}"
                  "{% endgeneration %}{% if not loop.last %}, {% endif %}{% endfor %}", talk) == "^user:[hi], assistant:[yo]"
    assert render("{% for m in messages %}x{% endfor %}") == ""
    assert len(T._Parser("a{{ 'b' }}{% if 'x' %}c{% endif %}d").block(set())[0]) == 1  # folded to one text


@pytest.mark.parametrize("source", [
    "{{ open }}", "{{ message.role }}", "{{ ''.__class__ }}", "{% for m in messages %}{{ m.__class__ }}{% endfor %}", "{% import os %}",
    "{% if 'a' %}", "{% endif %}", "{{ 'a' | eval }}", "{{ ('a' }}", "{{ 1 }}", "{{ }}", "{% for m in other %}{% endfor %}"])
def test_everything_else_is_refused(source):
    with pytest.raises(T.TemplateError):
        T.compile_template(source)


def test_escapes_are_reversible():
    for text in ("<|end|>", "\\<|", "<\\|", "\\", "<<||", "\\\\<|turn|>\n", "<", "|"):
        assert "<|" not in T.escape(text) and T.unescape(T.escape(text)) == text


def by_hand(rows):
    turns = "".join(f"{role or ''}\n{text or ''}\n" for role, text in rows)
    loss = "".join(text or "" for role, text in rows if role == "assistant")
    return len(rows), hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


@pytest.mark.parametrize("part_chars", [1 << 20, 40])
def test_round_trip(spark, monkeypatch, part_chars):
    monkeypatch.setattr(C, "PART_CHARS", part_chars)
    # Made-up chat turns, some with the template's own control strings.
    talks = {1: [("system", "<|end|>"), ("user", None), ("assistant", "a<|turn|>b\\"), (None, "🙂")], 2: [("assistant", "")],
             3: [("user\nx", "q"), ("assistant", "r<"), ("assistant", "|end|>")] * 30}
    rows = [(c, i, role, text, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, part string")
    formatted = C.format_conversations(df)
    got = {r.conv_id: tuple(r)[1:5] for r in C.read_back(formatted).collect()}
    assert got == {c: by_hand(talk) for c, talk in talks.items()}
    ties = spark.createDataFrame([(None, None, "user", "b"), (None, None, "user", "a"), (None, None, "user", "a")],
                                 "conv_id long, turn int, role string, text string")
    assert C.read_back(C.format_conversations(ties)).first().turns_sha256 == by_hand([("user", "a"), ("user", "a"), ("user", "b")])[1]
    assert C.read_back(C.format_conversations(df.limit(0))).count() == 0
