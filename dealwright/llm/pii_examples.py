"""Synthetic training data to bootstrap the PII tagger until real labelled data is available.

Lines are generated from templates, and all names and numbers are fake. The tagger's only features
are word shapes and cue words, so the templates focus on varying formats and their context.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dealwright.llm.expressions import SPANS_SCHEMA

# Template syntax: 9 is a digit, $A an uppercase letter, $w a lowercase word, $W a capitalised word
# and $U an uppercase word. {a|b} is a random choice, and <kind:...> labels a PII span.
MONTH_TEMPLATE = "{January|March|May|July|October|December}"
DATE_TEMPLATE = f"{{99/99/9999|9999-99-99|99.99.9999|9/9/9999|99 {MONTH_TEMPLATE} 9999|{MONTH_TEMPLATE} 99, 9999}}"
NAME_TEMPLATE = "{$W $W|$W $W|$W $A. $W|$W $W-$W}"

PII_TEMPLATES = (
    f"{{Mr.|Mrs.|Ms|Mx|Dr.|Dr|Prof.|Herr|Frau|Mme|Sra.}} <person:{{$W|{NAME_TEMPLATE}}}>",
    f"{{my name is|Name:|Dear|Regards,|Sincerely,|signed by|patient|Nombre:}} <person:{NAME_TEMPLATE}>",
    "<address:{9|99|999|9999} {$W|$W $W} {Street|Road|Avenue|Lane|Drive}>",
    "<address:{{9|99} rue {$W|$W $W}|Calle $W {9|99}|$W {Straße|Platz} {9|99}}>",
    "<telephone:{(999) 999-9999|999-999-9999|999.999.9999|99 99 99 99 99}>",
    "<telephone:{+9 (999) 999-9999|+99 99 9999 9999|+9-999-999-9999|+99999999999}>",
    "{phone|Phone:|Tel.|call|call me at|fax} <telephone:{9999999999|999-9999|999 9999 9999}>",
    "<mailbox:{$w|$w.$w|$w99} {[at] $w [dot]|(at) $w (dot)|at $w dot|AT $w DOT} $w>",
    "<mailbox:{$w|$w.$w}{[at]|(at)| [at] }$w.$w>",
    "{|SSN |ssn: }<account:999-99-9999>",
    "{||card }<account:{9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999}>",
    "{|IBAN |IBAN: }<account:{$A$A99 9999 9999 9999 9999 99|$A$A99999999999999999999}>",
    "{account|Account:|account number|passport|passport no.} <account:{99999999|$A99999999}>",
    f"{{born|born on|DOB:|date of birth:|birthday is|geboren am}} <birthday:{DATE_TEMPLATE}>",
)

NON_PII_TEMPLATES = (
    "{$W $W|$W $W $W|$W $W $W $W $W $W|$U $W $W $W|$U $U-$U 9.9|$U $U $U|$A. $W|$A $A $A $A $A}",
    f"{{|on |published |updated: |until }}{DATE_TEMPLATE}",
    "{9|99|999|9999|99999|999999|99999999|9999999999|9999999999999|9,999|999,999,999}",
    "{9999-9999|99-99|999-999|99:99|99:99:99|99%|99.99|(9999)|[99]|#999|+99|9/99}",
    "{version 9.|Version 9.9.|$w9.99.9|9.9.9999|999-9-99-999999-9|9 9 9 9 9|999 999|9999 9999}",
    "{$W 99|99 $W|9999 $W $W|999 $W $w|$A99|$A$A99}",
    '{|$w = "}' + "{9|9|9|$w}" * 24 + '{|"}',
    '{|$U = "}' + "{9|9|9|$A|$A}" * 24 + '{|"}',
    "{$w@$w.$w|$w.99@$w9.$w.$w|$w_$w|$w://$w.$w/$w|($w)|[$w]|$w's|$w-$w}",
    "{99.99.99.999|999.999.9.99|999.99.999.999|9.999.999.9|999.999.999.999}",
    "{$U!! $U!! $U,!!|$w### $w*** $W&&&|$w / $W / $w}",
    "{name|street|road|call|phone|account|card|born|may|at|at|dot|drive|dear|patient} $w",
    "{at $W|at $W $W|at 99:99|At $w|AT $U|name. $W $w|May 9999|the $W Street $w}",
    "{$w at $w at $w|$w at at $w|at at at at at at|At At At At At At $w|AT!! $U!! AT!!}",
)

# One word of filler text to place around the templates above.
PROSE_TEMPLATE = "{ $w| $w| $w| $w| $w| at|, $w|. $W|. $W|. $A}"


def generate_training_examples(
    spark: SparkSession, num_lines: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``text`` lines labelled with PII ``spans``, deterministically for a given seed."""
    rng = Random(seed)
    texts, spans = zip(*(_generate_labelled_line(rng) for _ in range(num_lines)))
    table = pa.table({"text": texts, "spans": spans})
    return spark.createDataFrame(table, f"text string, spans {SPANS_SCHEMA}")


def _generate_labelled_line(rng: Random) -> tuple[str, list[dict]]:
    parts = rng.choices(NON_PII_TEMPLATES, k=rng.randint(0, 2))
    parts += rng.choices(PII_TEMPLATES, k=rng.choice((0, 1, 1, 1)))
    rng.shuffle(parts)
    prefix = "{$W|$W|$A|$w|$U!!}" + PROSE_TEMPLATE * rng.randint(0, 4) + " "
    template = prefix if rng.random() < 0.8 else ""
    for part in parts:
        template += (
            part + "{|||||!!|***}" + PROSE_TEMPLATE * rng.randint(0, 4) + "{ | |, |. }"
        )
    template += "{|$w.|$W" + PROSE_TEMPLATE * 4 + ".}"
    text, spans = "", []
    for kind, pii_text, plain_text in re.findall(
        r"<(\w+):([^>]*)>|([^<]+)", _fill_template(template, rng)
    ):
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(pii_text)}
            )
        text += pii_text or plain_text
    return text, spans


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        replacements = {
            "$w": word,
            "$W": word.title(),
            "$U": word.upper(),
            "$A": word[0].upper(),
        }
        return replacements.get(match[0]) or rng.choice(string.digits)

    while "{" in template:
        template = re.sub(
            r"\{([^{}]*)\}", lambda m: rng.choice(m[1].split("|")), template
        )
    return re.sub(r"\$[wWUA]|9", fill_placeholder, template)
