"""A small synthetic dataset for training the PII tagger when no better labelled data is available.

All names, numbers and credentials are randomly generated.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.pii_patterns import is_card_number
from factorloom.llm.word_shapes import CUE_WORDS, iban_remainder
from factorloom.sources.storage import create_small_df

SCHEMA = "text string, spans array<struct<kind: string, start: long, end: long>>"

# In a template, « and » delimit the PII span, {cue[...]} expands to a cue word, and each wildcard
# below expands to a random character. The other placeholders are filled by ``_ExampleGenerator``.
_WILDCARDS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_letters + string.digits,
}
_EXAMPLE_TEMPLATES = {
    "email": (
        *(
            "«{word}@{word}.com»",
            "«{word}.{word}##@{word}#.{word}.org»",
            "<«{word}_#@{word}.de»>",
        ),
        *("«{word} [at] {word} [dot] com»", "«{word}.{word} (at) {word} (dot) org»"),
    ),
    "ip": (
        "«{ip}»",
        "({word} «{ip}»)",
        "«2001:db8:%%%%::%%%»",
        "«" + "%%%%:" * 7 + "%%%%»",
    ),
    "card": (
        "«{card}»",
        "{word} «{card}»",
        "{cue[card]} «#### #### #### ####»",
        "«{dashed_card}»",
    ),
    "phone": (
        *(
            "«+# (###) ###-####»",
            "«+## ## #### ####»",
            "«(###) ###-####»",
            "«###-###-####»",
        ),
        *(
            "{cue[phone]}: «0## #######»",
            "{cue[phone]} «###.###.####»",
            "{cue[phone]} «###-####»",
        ),
    ),
    "secret": (
        *(
            '{cue[secret]} = "«' + "%" * 40 + '»"',
            '{cue[secret]} = "«' + "%" * 32 + '»"',
        ),
        *("{cue[secret]} = '«" + "~" * 24 + "»'", "{cue[secret]}: «~~~#~~~~#~~~»"),
        *(
            "«{cue[secret]}=~~~~#~~~~~~~~~~~»",
            "«ghp_" + "~" * 36 + "»",
            "«AKIA{capitals}»",
        ),
    ),
    "account": ("«{iban}»", "{cue[account]}: «DE## #### #### #### #### ##»"),
    "ssn": ("«###-##-####»", "{cue[ssn]}: «#########»"),
    "name": ("{title} «{name} {name}»", "{title} «{name}» {word}"),
    None: (
        *(
            "{not_card}",
            "{word} {not_card}",
            "{cue[label]} {not_card}",
            "{cue[label]} #########",
        ),
        *(
            "{cue[label]} " + "%" * 40,
            "%" * 40,
            "%" * 32,
            "{cue[label]} 978-#-###-#####-#",
        ),
        *(
            "{cue[label]} #.#",
            "#.#.##",
            "#.#",
            "3##.##.4##.#",
            "20##-0#-1#",
            "1#/0#/20##",
            "1#:3#",
        ),
        *(
            "#",
            "##",
            "###",
            "19##",
            "19##-20##",
            "(19##)",
            "#,###,###",
            "$##.##",
            "#### ####",
        ),
        *(
            "https://{word}.com/{word}/###",
            "{word}.{word}",
            "{word}-{word}",
            "@{word}",
            "CC BY-SA",
        ),
        *(
            '{word} = "{word}"',
            "{word} = ##",
            "{word}={word}",
            "{word}_{word}",
            "{word}'s",
        ),
        *("|", "-", "{name} {name}", "{capitals}", "at {word}", "at {name}", "dot"),
        "{word} at {word} at",
        *(f"{{cue[{cue}]}} {{word}}" for cue in CUE_WORDS),
    ),
}


def generate_labelled_examples(
    spark: SparkSession, n_rows: int = 600, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and labelled ``spans`` that mix PII, hard negatives and filler words."""
    generator = _ExampleGenerator(seed)
    return create_small_df(spark, [generator.example() for _ in range(n_rows)], SCHEMA)


class _ExampleGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def example(self) -> tuple[str, list[tuple[str, int, int]]]:
        text, spans = "", []
        for kind in self._random.choices(
            [*_EXAMPLE_TEMPLATES, *[None] * len(_EXAMPLE_TEMPLATES)], k=3
        ):
            phrase = self._fill(
                self._random.choice(_EXAMPLE_TEMPLATES[kind])
            ).format_map(self)
            text += self._filler()
            if kind:
                start, end = (len(text) + phrase.index(delimiter) for delimiter in "«»")
                spans.append((kind, start, end - 1))
            text += phrase.replace("«", "").replace("»", "") + self._separator()
        return text + self._filler(), spans

    def __getitem__(self, field: str) -> str | dict[str, str]:
        choice = self._random.choice
        factories = {
            "word": lambda: self._letters(
                string.ascii_lowercase, self._random.randint(4, 8)
            ),
            "name": lambda: self["word"].title(),
            "capitals": lambda: self._letters(string.ascii_uppercase, 16),
            "cue": lambda: {
                cue: self._cased(choice(words.split()))
                for cue, words in CUE_WORDS.items()
            },
            "title": lambda: self["cue"]["title"].title() + choice(["", "."]),
            "ip": lambda: ".".join(str(self._random.randrange(256)) for _ in range(4)),
            "card": lambda: self._sixteen_digits(valid=True),
            "not_card": lambda: self._sixteen_digits(valid=False),
            "dashed_card": lambda: "-".join(["{}" * 4] * 4).format(*self["card"]),
            "iban": self._iban,
        }
        return factories[field]()

    def _fill(self, template: str) -> str:
        return "".join(
            self._random.choice(_WILDCARDS.get(symbol, symbol)) for symbol in template
        )

    def _letters(self, alphabet: str, count: int) -> str:
        return "".join(self._random.choices(alphabet, k=count))

    def _cased(self, word: str) -> str:
        return self._random.choices([word, word.title(), word.upper()], [16, 3, 1])[0]

    def _separator(self) -> str:
        return self._random.choices([" ", ". ", ", "], [8, 1, 1])[0]

    def _filler(self) -> str:
        count = self._random.randint(0, 6)
        return "".join(
            self._cased(self["word"]) + self._separator() for _ in range(count)
        )

    def _sixteen_digits(self, valid: bool) -> str:
        while is_card_number(number := self._fill("#" * 16)) != valid:
            pass
        return number

    def _iban(self) -> str:
        digits = self._fill("#" * 18)
        return f"DE{98 - iban_remainder(f'DE00{digits}'):02d}{digits}"
