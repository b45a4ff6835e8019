"""Synthetic labelled examples for training the PII tagger when no annotated data is available.

Every line is generated from templates. The tagger sees only word shapes, so random letters and digits in the right
formats train it as well as real names and numbers would, and the dataset contains no real personal data.
"""

import random
import string
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rankfolio.llm.word_shapes import CUE_WORDS


class _ValueTemplate(NamedTuple):
    """Alternatives, separated by ``|``, for a value's prefix (``leads``) and its format (``formats``).

    In a format, ``9`` is any digit, ``^`` an uppercase letter and ``~`` a lowercase word, so ``^~`` is a proper name.
    """

    leads: str
    formats: str


_DATE_FORMATS = "99/99/9999|9/9/9999|9/99/9999|99.99.9999|9999-99-99|99 March 9999|9 May 9999|July 9, 9999|October 99, 9999"

# PII kinds that the validated regex patterns cannot detect.
_PII_TEMPLATES = {
    "person": _ValueTemplate(
        "Mr. |Mrs. |Ms |Dr. |Dr |Prof. |Herr |Frau |Mme |Sra. |Dear |Hi |Regards, |Sincerely, |signed by "
        "|my name is |Name: |named ",
        "^~|^~ ^~|^~ ^~|^~ ^. ^~|^~ ^~-^~",
    ),
    "street_address": _ValueTemplate(
        "||at |Address: ",
        "9 ^~ Street|99 ^~ Road|999 ^~ Avenue|9999 ^~ St|99 ^~ ^~ Lane|999 ^~ ^~ Drive|9999 ^~ ^~ Blvd|999^ ^~ Street"
        "|999 ^~ Ave, ^~, ^^ 99999|99 ^~ Rd, ^~, ^^ 99999",
    ),
    "national_phone": _ValueTemplate(
        "|||call |Phone: |Tel. |fax |mobile: |at |+9 ",
        "(999) 999-9999|(999) 999 9999|999-999-9999|999.999.9999|999 9999 9999|99999 999999|99 99 99 99 99",
    ),
    "spelled_email": _ValueTemplate(
        "||mail: ",
        "~ at ~ dot com|~.~ at ~ dot org|~99 at ~ dot ~|~ [at] ~ [dot] net|~(at)~(dot)de|~ AT ~ DOT com|~[at]~.com",
    ),
    "ssn": _ValueTemplate("||SSN |SSN: |social security number ", "999-99-9999"),
    "iban": _ValueTemplate(
        "||IBAN |IBAN: |account ",
        "^^99 9999 9999 9999 9999 99|^^99 ^^^^ 9999 9999 9999 99|^^99 9999 9999 9999 9999 9999 999|^^99 9999 9999 9999"
        "|^^99999999999999999999|^^99^^^^9999999999",
    ),
    "birth_date": _ValueTemplate(
        "born |born on |Born on |Date of birth: |DOB |DOB: |birthday is ", _DATE_FORMATS
    ),
}
# Hard negatives: values that only resemble PII, or that the regex patterns already detect and validate.
_NON_PII_TEMPLATE = _ValueTemplate(
    "||||on |at |since |version |order |page |Updated: |see ",
    f"{_DATE_FORMATS}|9|99|999|9999|99999|9.9|9.99.9|v9.9.9|$99.99|9,999,999|99%|99:99|99:99:99|9999-9999|999-999|(9999)|[99]"
    "|999-9-99-999999-9|999 999|99 99|9 9 9 9|^^-9999|^^999|^^99|^^ ^^-^^ 9.9|^~ ^~|^~ ^~ ^~|^~, ^~ and ^~|99 ^~"
    "|9999 ^~ ^~|^~ Street|999.999.99.9|99.99.999.999|999.999.999.999|9.999.999.99|9999999999999999|9999 9999 9999 9999"
    '|9999-9999-9999-9999|~@~.com|~.99@~9.~.org|https://~.com/~/999|~.~(9, 99)|~ = "9~99~9~999~99~9~9999~99~9"'
    "|^^9^99^999^^9999^9^99^^999^9999^^99^9999|~_~|^~^~",
)
_SPAN_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class _ExampleGenerator:
    """Seeded generator of synthetic labelled lines."""

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)

    def line(self) -> tuple[str, list[tuple[str, int, int]]]:
        """Return a line of filler text containing up to three values, and the spans of those that are PII."""
        text, spans = self._prose(0), []
        for remaining in reversed(range(self.chance.randint(0, 3))):
            kind = (
                self.chance.choice([*_PII_TEMPLATES, "person"])
                if self.chance.random() < 0.45
                else None
            )
            prefix, value = (
                self._fill(choices)
                for choices in _PII_TEMPLATES.get(kind, _NON_PII_TEMPLATE)
            )
            start = len(text) + len(prefix)
            spans += [(kind, start, start + len(value))] if kind else []
            text += f"{prefix}{value}{self._punctuation(0.4)} {self._prose(min(remaining, 1))}"
        return text, spans

    def _word(self, min_length: int) -> str:
        return "".join(
            self.chance.choices(
                string.ascii_lowercase, k=self.chance.randint(min_length, 7)
            )
        )

    def _fill(self, choices: str) -> str:
        alphabets = {"9": string.digits, "^": string.ascii_uppercase}
        template = self.chance.choice(choices.split("|"))
        parts = [
            (
                self._word(2)
                if char == "~"
                else self.chance.choice(alphabets.get(char, char))
            )
            for char in template
        ]
        return "".join(parts)

    def _punctuation(self, probability: float) -> str:
        if self.chance.random() >= probability:
            return ""
        if self.chance.random() < 0.8:
            return self.chance.choice("..,,;:!?")
        return self.chance.choice(string.punctuation) * self.chance.randint(1, 3)

    def _prose(self, min_words: int) -> str:
        """Generate a few filler words, occasionally repeated or in upper or title case."""
        text = ""
        for _ in range(self.chance.randint(min_words, 6)):
            is_cue = self.chance.random() < 0.15
            word = (
                self.chance.choice(self.chance.choice(CUE_WORDS).split())
                if is_cue
                else self._word(1)
            )
            is_sentence_start = text.endswith(". ") or not (
                text or min_words or self.chance.random() < 0.7
            )
            repeats = (
                self.chance.randint(2, 30)
                if self.chance.random() < (0.1 if is_cue else 0.03)
                else 1
            )
            text += (
                f"{word.title() if is_sentence_start else word}{self._punctuation(0.25)} "
                * repeats
            )
        return self.chance.choices(
            [text, text.upper(), text.title()], weights=[10, 1, 2]
        )[0]


def generate_synthetic_examples(
    spark: SparkSession, n_lines: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``text`` lines with their PII ``spans``. The output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    lines = [generator.line() for _ in range(n_lines)]
    line_type = pa.struct({"text": pa.string(), "spans": _SPAN_TYPE})
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(lines, line_type)))
