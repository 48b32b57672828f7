"""Normalize texts into templates, replacing numbers, units and names with typed placeholders.

"Alice ran 5km" and "Bob ran twelve miles" both become `<name> ran <number> <unit>`. A token that a
placeholder replaces is a *slot*. Case and punctuation are dropped.

Names are detected by capitalization, which is lost in an uppercased or lowercased copy. Each text
therefore has two templates: one replaces names with placeholders and the other keeps them as words.
A third, literal *form* covers spans with so few words that they can only be matched by value.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import Words, hash_strings, window_hashes

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, temperature, data and currency, plus percentages.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mi mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l milliliter milliliters liter liters litre litres cup cups pint pints gallon gallons
    ms sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years mph kph kmh ° degree degrees celsius fahrenheit kb mb gb tb
    $ € £ ¥ cent cents dollar dollars euro euros yen rupee rupees usd eur gbp % percent
""".split()

# Words that are capitalized at the start of a sentence or question but are not names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given how i if in is it its let of on so solve suppose that the then there these
    this those to was we were what when where which while who why will with you
""".split()

# Pronouns can change when a name is substituted, so they are all normalized to one token.
PRONOUNS = "he him his she her hers they them their theirs".split()

NAMES_AS_SLOTS, NAMES_AS_WORDS, LITERAL = range(3)

_WORD, _NUMBER, _UNIT, _NAME = range(4)
_PLACEHOLDERS = ["", "<number>", "<unit>", "<name>"]
_DIGITS_PATTERN = r"\pN+(?:[.,:/]\pN+)*"
# A symbol counts as a unit only next to a number; otherwise it is treated as punctuation.
_TOKEN_PATTERN = rf"([$€£¥]?)({_DIGITS_PATTERN})([%°€]?)|([\pL\pM]+)|."


@dataclass(frozen=True)
class Templates:
    """A tokenized batch of texts, with the hash and kind of each distinct token."""

    tokens: Words
    values: np.ndarray
    kinds: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Templates:
        words = Words.of(texts)
        tokens = words.respelled(_split_into_tokens(words.vocabulary))
        lowercased = pc.utf8_lower(tokens.vocabulary)

        def is_in(word_list: list[str]) -> np.ndarray:
            return np.asarray(
                pc.is_in(lowercased, pa.array(word_list, lowercased.type))
            )

        first_chars = pc.utf8_slice_codeunits(tokens.vocabulary, 0, 1)
        is_number = np.asarray(pc.utf8_is_numeric(first_chars)) | is_in(NUMBER_WORDS)
        is_name = np.asarray(pc.utf8_is_upper(first_chars)) & ~is_in(SENTENCE_OPENERS)
        kinds = np.select(
            [is_number, is_in(UNITS), is_name], [_NUMBER, _UNIT, _NAME], _WORD
        )
        token_hashes = hash_strings(pc.if_else(is_in(PRONOUNS), "they", lowercased))
        return Templates(tokens, token_hashes, kinds)

    def windows(
        self, widths: Collection[int]
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (form, width, window hashes, slot mask) for each form and width.

        Every token gets a hash of the window ending at it, even if that crosses a text boundary.
        """
        placeholders = hash_strings(pa.array(_PLACEHOLDERS))
        caseless = np.where(self.kinds == _NAME, _WORD, self.kinds)
        kinds_by_form = {
            NAMES_AS_SLOTS: self.kinds,
            NAMES_AS_WORDS: caseless,
            LITERAL: caseless,
        }
        for form, kinds in kinds_by_form.items():
            is_literal = (kinds == _WORD) | (form == LITERAL)
            template = np.where(is_literal, self.values, placeholders[kinds])[
                self.tokens.ids
            ]
            is_slot = (kinds != _WORD)[self.tokens.ids]
            for width, hashes in enumerate(
                window_hashes(template, max(widths, default=1)), 1
            ):
                if width in widths:
                    yield form, width, hashes, is_slot


def _split_into_tokens(words: pa.Array) -> pa.Array:
    """Split words into space-separated numbers, letter runs and unit symbols, dropping the rest."""
    words = pc.utf8_trim(words, ".,")
    needs_split = pc.invert(pc.utf8_is_alpha(words))
    spaced = pc.replace_substring_regex(
        words.filter(needs_split), _TOKEN_PATTERN, r"\1 \2 \3\4 "
    )
    return pc.replace_with_mask(words, needs_split, spaced)
