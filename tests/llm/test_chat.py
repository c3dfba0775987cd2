"""Templates against their expected renderings, and conversations against an exact round trip. All turns are made up."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import chat
from tallyline.llm.templates import FILTERS, compile_template, fold, parse

PIECES = st.sampled_from([*chat.CONTROL, "\\", "<", "[", "/", "INST]", "s>", " ", "\n", "a", "É", "𝄞"])
SHAPE = "conv_id long, turn long, role string, text string, formatted string"


@pytest.mark.parametrize(
    ("template", "names", "text"),
    [
        ("a {{ x }}{# no #}", {"x": 1}, "a 1{# no #}"),
        ("{% for x in xs %}{{ loop.index }}{% if not loop.last %}, {% endif %}{% endfor %}", {"xs": [5, 6]}, "1, 2"),
        ("{% if x == 1 %}one{% elif x in ys %}{{ ys[0] ~ ys[x] }}{% else %}?{% endif %}", {"x": 2, "ys": [2, 3, 4]}, "24"),
        ("{% set y = x | upper | trim %}<{{ y }}>", {"x": " b "}, "<B>"),
        ("  {%- if x is_odd %}{% endif %}", {}, None),
        ("{% for x in xs %}", {}, None),
        ("{{ x | open }}", {"x": "/etc/passwd"}, None),
        ("{{ x.__class__ }}{{ x['upper'] }}", {"x": "b"}, ""),
        ("{{ n | default('none') }} {{ 7 % 4 + 1 }} {{ (1 > 2 or 'y') ~ '\\n' }}", {}, "none 4 y\n"),
    ],
)
def test_templates_render_or_are_refused(template, names, text):
    if text is None:
        with pytest.raises(ValueError):
            compile_template(template)
    else:
        assert compile_template(template)(names)[0] == text


def test_constant_parts_are_folded():
    tree = fold(parse("a{{ 'b' ~ (1 + 2) }}{% if 1 > 2 %}{{ x }}{% else %}c{% endif %}{{ x }}"), FILTERS)
    assert [p.kind for p in tree.parts] == ["value", "name"]
    assert tree.parts[0].parts == ("ab3c",)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "a\nb[TEXT]"]), st.lists(PIECES).map("".join))))
def test_turns_survive_any_control_string(turns):
    text, loss = compile_template(chat.TEMPLATE, {"escape": chat.escape})({"turns": [{"role": r, "text": t} for r, t in turns]})
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]


def test_conversations_are_read_back_whole(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]", "x"), (1, 0, "user", "Héllo 𝄞", "x"), (1, 2, "assistant", "", "x"), (1, 2, "assistant", "again " * 50_000, "x"),
        (2, None, None, None, None), (None, 0, "system", "a", "x"), (3, 0, "user", "same", "x"), (3, 0, "user", "same", "x"),
    ]
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(rows, SHAPE))).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1], x[2] or "", x[3] or ""))
        said = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        learned = "".join(x[3] for x in turns if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars > len(learned)
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], SHAPE))).count() == 0
