"""Personal data: plain rules against regular expressions, disguises by example. All identifiers are made up."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sketchframe.llm.personal_data import Copy, find_personal_data, listed, luhn, personal_data


def _plain(text):
    """The rules written as plain expressions."""
    found = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(digits(m)) <= 15]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


@given(st.text(alphabet="a._%@-+ 0123456789()é\n", max_size=60))
@settings(max_examples=400, deadline=None)
def test_plain_rules_equal_the_expressions(text):
    assert listed(find_personal_data(text)[0]) == _plain(text)


def test_check_digit():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


@pytest.mark.parametrize("text, kind, found", [
    ("write to jane (at) example [dot] org now", "email", "jane (at) example [dot] org"),
    ("mail bob at host dot example dot com.", "email", "bob at host dot example dot com"),
    ("mail аnnа@exаmple.com!", "email", "аnnа@exаmple.com"),
    ("mail 𝐣𝐚𝐧𝐞@𝖾𝗑𝖺𝗆𝗉𝗅𝖾.𝚌𝚘𝚖 now", "email", "𝐣𝐚𝐧𝐞@𝖾𝗑𝖺𝗆𝗉𝗅𝖾.𝚌𝚘𝚖"),
    ("mail ρaul@examρle.com now", "email", "ρaul@examρle.com"),
    ("mail mɑrɡo@exɑmple.orɡ now", "email", "mɑrɡo@exɑmple.orɡ"),
    ("card four one one one 1111 1111 one one one one.", "card", "four one one one 1111 1111 one one one one"),
    ("host １９２.168.0.１ is up", "ip", "１９２.168.0.１"),
    ("host 10 dot 0 dot 0 dot 7 is up", "ip", "10 dot 0 dot 0 dot 7"),
    ("call +4٤ 20 5550 one two three.", "phone", "+4٤ 20 5550 one two three"),
])
def test_disguises_map_back_to_the_source(text, kind, found):
    disguised = find_personal_data(text)[1]
    assert [text[a:b] for a, b in disguised[kind]] == [found]


@pytest.mark.parametrize("text", [
    "We met at noon. The dot on the map was one of two.", "Look at this (at) once.", "one, two, three, four", "Ωmega at Αlpha",
])
def test_ordinary_prose_has_no_disguised_data(text):
    assert not any(find_personal_data(text)[1].values())


def test_copy_keeps_offsets_through_several_rewrites():
    copy = Copy("ab cd ef")
    copy.rewrite([(0, 2, "X"), (3, 5, "")])
    copy.rewrite([(0, 1, "YZ")])
    assert copy.text == "YZ  ef"
    assert copy.source((0, 2)) == (0, 2) and copy.source((4, 6)) == (6, 8)


def test_table_with_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (None, "a@b.cd", 1), (3, "a@b.cd", 1), (3, "a@b.cd", 1), (4, "a" * 200_000 + " 1" * 50_000, 1)]
    got = personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert sorted((r.doc_id or 0, r.n_email) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 0)]
    assert {r.base_sha256 for r in got if r.doc_id == 1} == {sha256(b"").hexdigest()}
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
