"""Reference data for personal names and writing scripts."""

from __future__ import annotations

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elizabeth Emily Emma Fatima Hannah Isabel
        Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria Marie Mary Monika Olivia Patricia Sarah Susan
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François Hans Jacques James
        Javier John José Joseph Juan Klaus Matthew Michael Paul Peter Pierre Richard Robert Stefan Thomas William
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Monsieur Mme Mlle Señor Señora Sr Sra".split()

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = (
    "ов ова ев ева ин ина ский ская ович овна ος ου ης ας ski ska ová".split()
)

# (consonants, vowels) per script. Synthetic family names alternate between the two.
SYLLABLE_LETTERS = {
    "Latin": ("bcdfghklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφχ", "αεηιου"),
}

# First and last character of a contiguous range of basic letters in each non-Latin script.
LETTER_RANGES = {
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Armenian": "աք",
    "Hebrew": "את",
    "Arabic": "تغ",
    "Devanagari": "कन",
    "Thai": "กร",
    "Hiragana": "かぢ",
    "Katakana": "カヂ",
    "Hangul": "가갛",
    "Han": "一乃",
}


def get_alphabet(script: str) -> str:
    first, last = LETTER_RANGES[script]
    return "".join(map(chr, range(ord(first), ord(last) + 1)))
