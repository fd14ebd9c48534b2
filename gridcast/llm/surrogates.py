"""Personal data in texts, replaced by surrogates of the same kind and form.

A surrogate is a keyed permutation of its original: every digit becomes a digit and every letter a
letter of the same alphabet and case. So the same person or account has the same surrogate in all
documents, and two different ones never share one, without a table of what was replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import set_aside, table

#: Characters are replaced within their alphabet.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüýß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
)
HEXADECIMAL = ("0123456789", "abcdef", "ABCDEF")
#: In names, vowels stay vowels, so that surrogates can be spoken. Names are put in small letters first.
NAME_ALPHABETS = ("aeiou", "bcdfghjklmnprstvwz", "àáâãäåæèéêëìíîïòóôõöøùúûü", "çñ", *ALPHABETS[5:9:2])
#: Given names are replaced by others of the same gender.
GIVEN_NAMES = (
    [
        "Abdul", "Adam", "Ahmed", "Alan", "Albert", "Alejandro", "Alexander", "Ali", "Amit", "André", "Andrew",
        "Anthony", "Antonio", "Arjun", "Benjamin", "Brian", "Carlos", "Charles", "Christopher", "Daniel", "David",
        "Diego", "Dmitri", "Edward", "Eric", "Fernando", "François", "George", "Giovanni", "Hans", "Hassan", "Henry",
        "Hiroshi", "Ibrahim", "Igor", "Ivan", "James", "Jean", "Jens", "John", "José", "Joseph", "Juan", "Jürgen",
        "Kenneth", "Kevin", "Klaus", "Lars", "Luca", "Luis", "Mario", "Matthew", "Michael", "Miguel", "Mohammed",
        "Nikolai", "Omar", "Pablo", "Paul", "Pedro", "Peter", "Pierre", "Rahul", "Richard", "Robert", "Samuel",
        "Sanjay", "Sergei", "Stefan", "Steven", "Thomas", "Vijay", "Vladimir", "Walter", "William", "Wolfgang",
        "Yusuf",
    ],
    [
        "Aisha", "Alice", "Amanda", "Amelia", "Ana", "Andrea", "Angela", "Anita", "Anna", "Barbara", "Beatriz",
        "Camille", "Carmen", "Caroline", "Catherine", "Charlotte", "Claire", "Claudia", "Deborah", "Diana", "Elena",
        "Elizabeth", "Emily", "Emma", "Fatima", "Francesca", "Gabriela", "Hannah", "Heike", "Helen", "Ingrid",
        "Irina", "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Katarzyna", "Laila", "Laura", "Linda", "Lucia",
        "Margaret", "Maria", "Marie", "Martha", "Mary", "Mei", "Michelle", "Monika", "Nadia", "Natalia", "Nicole",
        "Olga", "Patricia", "Petra", "Priya", "Rachel", "Rebecca", "Renate", "Rosa", "Sandra", "Sarah", "Silvia",
        "Sofia", "Sophie", "Stephanie", "Sunita", "Susan", "Svetlana", "Tatiana", "Teresa", "Ursula", "Valentina",
        "Victoria", "Yasmin", "Yuki", "Zainab",
    ],
)
#: Names that are also ordinary words or months. Alone, they are names only before "'s" or what a person does.
ORDINARY = ["April", "August", "Baker", "Bill", "Bishop", "Black", "Brown", "Cook", "Day", "Field", "Frank", "Grace", "Grant", "Green", "Hill", "Hope",
            "Joy", "June", "King", "Long", "Love", "Mark", "May", "Park", "Price", "Rich", "Rose", "Stone", "White", "Will", "Wood", "Young"]
ROUNDS = 6

_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra)\.?"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+){0,4}+"
_GIVEN = f"(?:{'|'.join(name for names in GIVEN_NAMES for name in names)})"
#: What comes before or after a full name that has neither a title nor a listed given name.
_INTRODUCED = r"(?<=(?:[Mm]y name is|I am|I['’]m|[Nn]ame:|[Aa]uthor:|[Pp]atient:|Dear|Signed) )"
_REACHED = r"(?= ?[<(][\p{L}\p{N}._%+-]{1,64}@)"
_CAPITALS = rf"{_GIVEN.upper()}(?: \p{{Lu}}\.){{0,3}} \p{{Lu}}{{2,30}}(?:-\p{{Lu}}{{2,30}})?(?!\p{{L}})"
#: A listed given name needs a surname, any other name a title or its place in the text. All repeats have bounds, as below.
PERSON = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_CAPITALS}|{_INTRODUCED}{_NAME} {_NAME}|{_NAME} {_NAME}{_REACHED}|(?:{_TITLE} ){{0,3}}{_GIVEN}(?:[ -]{_GIVEN}){{0,3}}(?: \p{{Lu}}\.){{0,3}} {_NAME}|(?:{_TITLE} ){{1,3}}(?:\p{{Lu}}\. ){{0,3}}{_NAME}(?:(?: \p{{Lu}}\.){{0,3}} {_NAME})?)"
#: With an area code in brackets, in groups of three and four digits, or after a leading zero.
_NATIONAL = r"(?:\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|(?:1[ .-])?\d{3}(?<mark>[ .-])\d{3}\k<mark>\d{4}|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]\d{3,5}|0\d{2,4}[ /-]\d{6,8})"

_WORDS = r"(?<![\p{L}\p{N}._%+-])"
#: A domain name has at most 127 labels; without the bound, a long run of dots exhausts the stack.
PATTERNS = {
    "email": _WORDS + r"[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,126}\p{L}{2,}",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}|[prs]k_(?:live|test)_[0-9A-Za-z]{16,}|gh[oprsu]_[0-9A-Za-z]{36})(?![A-Za-z0-9])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:(?:[A-Z0-9]{4}){2,7}[A-Z0-9]{0,3}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\p{N}])",
    "long address": r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]{0,39}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "social security": r"(?<![\p{L}\p{N}.+/-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\p{L}\p{N}]|[.-]\d)",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": r"(?<![\p{L}\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "national phone": r"(?<![\p{L}\p{N}.+/-])" + _NATIONAL + r"(?![\p{L}\p{N}]|[.-]\d)",
    "card": r"(?<![\p{L}\p{N}.+-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\p{L}\p{N}])",
    "person": PERSON,
}
ENTITY = "|".join(p.replace(r"\1", r"\k<gap>").replace("([ -]?)", "(?<gap>[ -]?)") for p in PATTERNS.values())
#: What tells names from the other entities: a capital first, and no digit or "@".
_PERSONAL = r"^(?!AKIA[A-Z]{16}$)\p{Lu}[^\d@]*$"
#: What follows a name that is also an ordinary word.
_ACTS = r"(?=['’]s\b| (?:said|says|wrote|writes|told|asked|replied|lives|works|called)\b)"


def names_in(text: Column) -> Column:
    """The words of all names of persons found in a text, without titles and initials."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), lambda e: F.split(e, " ")))
    return F.array_distinct(F.filter(words, lambda w: ~w.rlike(rf"^(?:{_TITLE}|\p{{Lu}}\.)$")))


def _is(kind: str, entity: Column) -> Column:
    return entity.rlike(f"^(?:{PATTERNS[kind]})$")


def _shifted(character: Column, by: Column, alphabets: tuple) -> Column:
    """The character ``by`` places further in its alphabet; others stay."""
    found = character
    for alphabet in alphabets:
        place = F.instr(F.lit(alphabet), character) - 1
        found = F.when(place >= 0, F.substring(F.lit(alphabet), F.pmod(place + by, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))).otherwise(found)
    return found


def permuted(text: Column, key: Column, alphabets: tuple = ALPHABETS) -> Column:
    """A keyed permutation of all texts of the same form. In each round every other character is
    shifted by a hash of the characters that stay, so each round can be undone."""

    def turn(characters: Column, i: Column) -> Column:
        rest = F.xxhash64(key, i, F.array_join(F.transform(characters, lambda c, at: F.when(at % 2 == i % 2, F.lit("")).otherwise(c)), ""))
        return F.flatten(F.transform(F.array(rest), lambda h: F.transform(characters, lambda c, at: F.when(at % 2 == i % 2, _shifted(c, F.pmod(F.xxhash64(h, at), F.lit(1 << 30)), alphabets)).otherwise(c))))

    return F.array_join(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.split(text, ""), turn), "")


def _internet_address(entity: Column, key: Column) -> Column:
    """Four numbers below 256, of which two are shifted in each round by a hash of the others."""

    def turn(n: Column, i: Column) -> Column:
        return F.transform(n, lambda x, at: F.when(at % 2 == i % 2, F.pmod(x + F.pmod(F.xxhash64(key, i, at, F.get(n, (at + 1) % 4), F.get(n, (at + 3) % 4)), F.lit(256)).cast("int"), F.lit(256))).otherwise(x))

    numbers = F.transform(F.split(entity, r"\."), lambda x: x.cast("int"))
    return F.array_join(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), numbers, turn), ".")


def _card(entity: Column, key: Column) -> Column:
    """The first digit tells the kind of card and stays, and the last makes the number valid again."""
    body = F.concat(F.substring(entity, 1, 1), permuted(F.substring(entity, F.lit(2), F.length(entity) - 2), key))
    digits = F.reverse(F.split(F.regexp_replace(body, r"\D", ""), ""))
    doubled = F.transform(digits, lambda d, at: F.when(at % 2 == 0, F.get(F.array(*[F.lit(sum(divmod(2 * i, 10))) for i in range(10)]), d.cast("int"))).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, x: a + x)
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _remainder(account: Column) -> Column:
    """An account number modulo 97, with letters as the numbers from 10 on."""
    letter = lambda c: F.ascii(c) - 55
    return F.aggregate(F.split(F.replace(account, F.lit(" "), F.lit("")), ""), F.lit(0), lambda a, c: F.when(c.rlike("[A-Z]"), a * 100 + letter(c)).otherwise(a * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97)


def _account(entity: Column, key: Column) -> Column:
    """The country stays, and the check digits are made right again."""
    country, rest = F.substring(entity, 1, 2), permuted(F.substring(entity, F.lit(5), F.length(entity)), key)
    return F.flatten(F.transform(F.array(rest), lambda r: F.array(F.concat(country, F.lpad((98 - _remainder(F.concat(r, country, F.lit("00")))).cast("string"), 2, "0"), r))))[0]


def _person(entity: Column, key: Column) -> Column:
    """Titles stay. A known given name becomes another of its gender; other names are permuted. Each
    word has its own surrogate, so a part of a name matches the whole, also in capitals."""

    def name(word: Column) -> Column:
        cased = lambda old, new: F.when(old == F.lower(old), new).otherwise(F.upper(new))
        found = F.array_join(F.zip_with(F.split(word, ""), F.split(permuted(F.lower(word), key, NAME_ALPHABETS), ""), lambda old, new: F.coalesce(cased(old, new), new, F.lit(""))), "")
        capitals = (word == F.upper(word)) & (F.length(word) > 1)
        listed = F.when(capitals, F.initcap(word)).otherwise(word)
        for names in GIVEN_NAMES:
            place = F.array_position(F.array(*[F.lit(n) for n in names]), listed)
            step = F.pmod(F.xxhash64(key, F.lit("name")), F.lit(len(names) - 1)) + 1
            new = F.get(F.array(*[F.lit(n) for n in names]), F.pmod(place - 1 + step, F.lit(len(names))).cast("int"))
            found = F.when(place > 0, F.when(capitals, F.upper(new)).otherwise(new)).otherwise(found)
        return found

    return F.array_join(F.transform(F.split(entity, " "), lambda w: F.when(w.rlike(f"^{_TITLE}$"), w).otherwise(name(w))), " ")


def surrogate(entity: Column, key: Column) -> Column:
    """The replacement of one detected entity."""
    mail = F.lower(entity)  # an address is the same in capitals
    top = F.regexp_extract(mail, r"\.\p{L}+$", 0)  # it keeps its top-level domain
    email = F.concat(permuted(F.substring(mail, F.lit(1), F.length(mail) - F.length(top)), key), top)
    code = F.regexp_extract(entity, r"^(?:AKIA|[prs]k_(?:live|test)_|gh[oprsu]_|\+\d{1,3})", 0)  # what tells the kind or the country
    coded = F.concat(code, permuted(F.substring(entity, F.length(code) + 1, F.length(entity)), key))
    plain = F.when(entity.rlike("^[0-9A-Fa-f]{32,}$"), permuted(entity, key, HEXADECIMAL)).otherwise(coded)
    return F.when(_is("email", entity), email).when(_is("address", entity), _internet_address(entity, key)).when(_is("card", entity), _card(entity, key)).when(_is("account", entity), _account(entity, key)).when(entity.contains(":"), permuted(F.lower(entity), key, HEXADECIMAL)).when(entity.rlike(_PERSONAL), _person(entity, key)).otherwise(plain)


def valid_card(entity: Column) -> Column:
    """Whether a card number's check digit is right."""
    digits = F.reverse(F.split(F.regexp_replace(entity, r"\D", ""), ""))
    values = F.transform(digits, lambda d, at: F.when(at % 2 == 1, F.get(F.array(*[F.lit(sum(divmod(2 * i, 10))) for i in range(10)]), d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def _mistaken(entity: Column) -> Column:
    """Whether a card or account number fails its own check, and so is another number."""
    moved = F.concat(F.substring(entity, F.lit(5), F.length(entity)), F.substring(entity, 1, 4))
    return F.when(_is("card", entity), ~valid_card(entity)).when(_is("account", entity), _remainder(moved) != 1).otherwise(F.lit(False))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs(text)`` with ``text`` rewritten and ``n_replaced``, the number of entities replaced.

    Found are email addresses, access keys and long hexadecimal secrets, internet addresses, phone and
    social security numbers, card and account numbers with right check digits, and names: after a title
    or an introduction such as "my name is", before an email address in brackets, or with a listed given
    name. Wherever a word of such a name stands alone in the same text, it is replaced as in the name,
    unless it is an ordinary word there. A null text stays null, with no entities. Rows and other
    columns stay, but for one named ``n_replaced``."""
    secret, order = F.lit(key), [c for c in docs.columns if c != "n_replaced"]
    docs, others = set_aside(docs.drop("n_replaced"), ["text"])
    alone = F.transform("names", lambda w: F.when(w.isin(ORDINARY), F.concat(w, F.lit(_ACTS))).otherwise(w))
    mentions = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(alone, "|"), F.lit(r")(?!\p{L})"))
    names = F.flatten(F.transform(names_in(F.col("text")), lambda w: F.when(w.isin(ORDINARY), F.array(w)).otherwise(F.array(w, F.upper(w)))))
    named = docs.withColumn("names", names).withColumn("entity", F.when(F.size("names") > 0, mentions).otherwise(ENTITY))
    found = named.withColumn("found", F.regexp_extract_all("text", "entity", F.lit(0)))
    number = F.coalesce(F.size(F.filter("found", lambda e: ~_mistaken(e))), F.lit(0))
    new = F.transform("found", lambda e: F.when(_mistaken(e), e).otherwise(surrogate(e, secret)))
    between = F.split("text", F.col("entity"), -1)
    text = F.when(F.size("found") > 0, F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")).otherwise(F.col("text"))
    kept = iter(others)
    return found.select(*[text.alias(c) if c == "text" else next(kept) for c in order], F.greatest(number, F.lit(0)).cast("long").alias("n_replaced"))


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document's text with surrogates in place of personal data."""
    return with_surrogates(table(spark, folder, "documents").select("doc_id", "text"), key)
