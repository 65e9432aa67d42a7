"""Synthetic sentences with labelled PII, used for training until annotated text is available.

Real annotations are scarce and must not be redistributed. All values here are randomly generated.
"""

import calendar
import re
from collections.abc import Callable
from random import Random
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfeed.llm.batches import map_values
from postfeed.llm.pii_candidates import iban_remainder, is_card_number
from postfeed.sources.scratch import materialize

# Placeholders: # is a digit, % a digit from 2 to 9, & a hex digit, ~ a word, ^ a name, ¤ a month.
# Each kind maps to (standalone templates, templates that require a context cue, context cues).
_PII_TEMPLATES = {
    "email": (
        "~ [at] ~ [dot] com|~.~(at)~.org|~ at ~ dot net|é~.##@~.com|~ @ ~.fr|~{at}~{dot}de"
        "|~ AT ~ DOT com|~ü~@~.de|~_~ (at) ~ (dot) es|~ñ.##@~#.~.com|~@~[.]org"
        "|~.~ at ~.com|~ AT ~.org|~_~ at ~.de|~.~ AT ~.~.edu",
        "~ at ~.com|~ at ~.fr|~## at ~.net",
        "email:|mail me:|write to|contact|courriel :|correo",
    ),
    "ip": (
        "2001:db8:&&&&:&&&::&&&&|fe80::&&&&:&&&&:&&&&:&&&&|1##[.]%#[.]1##[.]%#"
        "|2a0&:&&&&:&&&&:&&&&:&&&&:&&&:&&&&:&&|2001:db8::&&|1##.%#.%.1##",
        "",
        "client|IP|logged in from|host|connected from",
    ),
    "card": (
        "%###############|4### #### #### ####|5###-####-####-####|37## ###### #####"
        "|%###.####.####.####|4############|37#############",
        "",
        "card|Visa|credit card number:|carte|Kreditkarte|tarjeta|my card is",
    ),
    "phone": (
        "(%##) ###-####|%##-%##-####|%##.%##.####|+1 (###) ###-####|0% ## ## ## ##|0%.##.##.##.##"
        "|1-%##-###-####|+49 %#/#######|0044 %# #### ####|(0%#) #### ####|0%## ### ####",
        "%#########|%##-####|%## ### ####|0%########|0%#/#######",
        "call|phone:|Tel.|call me on|mobile|fax|téléphone :|Telefon|teléfono|my phone number is",
    ),
    "ssn": (
        "1##-%#-%###|4##-#%-###%|5##-%#-#%##|2##-1#-1###|0%#-#%-%###|7##-%#-%###",
        "3##%#%###|5## %# %###|1###%###%",
        "SSN|SSN:|social security number|taxpayer number is",
    ),
    "iban": (
        "DE00 #### #### #### #### ##|FR00#######################|GB00 WEST #### #### #### ##"
        "|ES00 #### #### #### #### ####|NL00BANK##########|DE00##################",
        "",
        "IBAN|IBAN:|transfer to|Konto|compte|cuenta",
    ),
    "birth_date": (
        "",
        "1#/0%/19##|19##-0%-2%|%.%.19##|2% ¤ 19##|¤ %, 200#|0%/1#/200#|% ¤ 19##|¤ 1#, 19##",
        "born|born on|date of birth:|DOB|née le|geboren am|nacido el|my birthday is",
    ),
    "address": (
        "%# ^ Street|1## ^ ^ Road|%### ^ Ave|% ^ Lane|%# rue de la ^|^straße %#|Calle ^, %#"
        "|1# avenue ^|%## ^ Drive",
        "",
        "lives at|address:|ship to|habite|wohnt|vive en",
    ),
}
# Hard negatives: non-PII values that resemble PII, in the same three-part structure.
_NON_PII_TEMPLATES = (
    "%#########|1#########|%########|%###############|978##########|1############|%##-####"
    "|1#/0%/20##|20##-0%-1#|19##-0%-2%|2% ¤ 20##|¤ %, 19##|% ¤ 19##|%.%.19##|1#:%#:0#|0#:##:##"
    "|%##.%##.###.###|19## 19## 20## 20##|%### #### #### #### ####|%## ### #### ## ###|0.#########"
    "|%.################|AB## CDEF ####|XK##############|&&:&&:&&:&&:&&:&#|%## ## #### ###"
    "|~ at ~.~#|~ at ~ dot ~|~ at %.#|~ at %#.##|0%#######|%# ### ### ###|000000000"
    "|~ at ~.com|contact us at ~.org",
    "%##-###-####|%##-##-####|%###-####-####-####|0% ## ## ## ##|%##.###.####",
    "order|invoice no.|tracking number|serial|ISBN|part|version|ref:|ticket #|total $|timestamp"
    "|published|updated on|commande|Rechnung|pedido|id =",
)
_SUFFIXES = (" ", " ", " ", ". ", ", ", ".\n", "!! ", ") ", "")
_UNIT_SUFFIXES = (" units ", " bytes ", " EUR ", " views ")


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Deterministically generate ``num_rows`` rows of ``text`` and labelled ``spans``."""
    return_type = "text string, spans array<struct<kind string, start int, end int>>"
    examples = map_values(made_up_example, F.col("id"), return_type)
    seeds_df = spark.range(0, num_rows, 1, 1 + num_rows // 2000)
    # Materialize, or a task that also consumes the rows would leave a second Python worker running.
    return materialize(seeds_df.select(F.inline(F.array(examples))))


def made_up_example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a text of random values and filler words, and its PII spans as (kind, start, end)."""
    rng, text, spans = Random(seed), "", []
    # Record-style examples contain consecutive, space-separated PII values.
    is_record = rng.random() < 0.2
    for _ in range(rng.randint(1, 3) + is_record):
        kind = (
            rng.choice(list(_PII_TEMPLATES))
            if is_record or rng.random() < 0.4
            else None
        )
        standalone_templates, cued_templates, cues = (
            part.split("|") for part in _PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES)
        )
        template = rng.choice(
            [template for template in standalone_templates + cued_templates if template]
        )
        if not (is_record and text):
            text += _fill_template("~ " * rng.choice((0, 1, 2, 4, 6)), rng)
        if template in cued_templates or (not is_record and rng.random() < 0.4):
            text += f"{rng.choice(cues)} "
        value = _with_check_digits(kind, _fill_template(template, rng))
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        suffix = (
            " "
            if is_record
            else rng.choice(_SUFFIXES if kind else _SUFFIXES + _UNIT_SUFFIXES)
        )
        text += value + suffix
        if not suffix:
            return text, spans
    return text + _fill_template("~ " * rng.randint(0, 4), rng), spans


def _fill_template(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))

    generators: dict[str, Callable[[], str]] = {
        "#": lambda: rng.choice(digits),
        "%": lambda: rng.choice(digits[2:]),
        "&": lambda: rng.choice(f"{digits}abcdef"),
        "~": generate_word,
        "^": lambda: generate_word().title(),
        "¤": lambda: calendar.Month(rng.randint(1, 12)).name.title(),
    }
    return re.sub("[#%&~^¤]", lambda match: generators[match[0]](), template)


def _with_check_digits(kind: str | None, value: str) -> str:
    """Set valid check digits on cards and IBANs, and make non-PII numbers fail card validation."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card" or (kind is None and is_card_number(value)):
        candidates = (value[:-1] + digit for digit in digits)
        return next(
            candidate
            for candidate in candidates
            if is_card_number(candidate) == (kind == "card")
        )
    return value
