"""Replace personal data by surrogates of the same kind.

E-mail addresses, phone and card numbers, IP addresses, secrets and titled
names are found by pattern. Each distinct entity gets one surrogate, derived
from a secret key, so all its mentions change alike. A surrogate keeps the type
and look of what it replaces: digits stay digits in the same layout, capitals
stay capitals, a name keeps its title, script and gender. A surrogate is used
only if no other entity has it and it occurs nowhere as an original; otherwise
the next one is derived.

A title introduces a person to a text. All mentions of that person in the text
then change alike: with or without the title, and by full name or last name.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import stored

# Titles by gender, and first names by script and gender, for surrogate names.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Signora", "Г-жа", "Госпожа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "Г-н", "Господин"],
}
FIRST_NAMES = {
    ("latin", "f"): ["Ada", "Clara", "Elena", "Greta", "Ines", "Laura", "Nora", "Vera"],
    ("latin", "m"): ["Anton", "Bruno", "David", "Felix", "Hugo", "Leo", "Martin", "Oscar"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "m"): ["Антон", "Борис", "Глеб", "Денис", "Иван", "Лев", "Олег", "Павел"],
}
SYLLABLES = {
    "latin": ["ba", "den", "fi", "gor", "ha", "kel", "lo", "mar", "ni", "os", "per", "ro", "sil", "ta", "ven", "wi"],
    "cyrillic": ["ба", "вен", "га", "дор", "зи", "кел", "ло", "мар", "ни", "ор", "пе", "ро", "сил", "та", "фе", "ши"],
}

PERSON = r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?"
TITLE = r"(?=[MFSHГ])(?i:" + "|".join(TITLES["f"] + TITLES["m"]) + r")\.? "
NAME = TITLE + PERSON
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\d-])",
    "phone": r"(?<![\d\w])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "name": r"(?<![\p{L}])" + NAME,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
ATTEMPTS = 12  # at a surrogate that is free


def _kind(mention: Column) -> Column:
    kinds = F.when(F.lit(False), "")
    for kind, pattern in PATTERNS.items():
        kinds = kinds.when(mention.rlike(f"^(?:{pattern})$"), kind)
    return kinds.when(mention.rlike(f"^{PERSON}$"), "name").otherwise("secret")


def _person(mention: Column) -> Column:
    """A mention's gender by title, NULL without one, and its name in lower case."""
    title = F.lower(F.regexp_extract(mention, f"^({TITLE})", 1))
    female = F.regexp_replace(title, r"\.? $", "").isin([t.lower() for t in TITLES["f"]])
    return F.struct(F.when(title != "", F.when(female, "f").otherwise("m")).alias("gender"), F.lower(F.regexp_replace(mention, f"^{TITLE}", "")).alias("name"))


def _last_name(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def _entity(kind: Column, mention: Column, people: Column) -> Column:
    """What all mentions of an entity share: digits without layout, the text in lower case, or a gender and name.

    A last name alone stands for the longest name that ends with it among the
    ``people`` that titles introduce to the text.
    """
    own = _person(mention)
    same = F.filter(people, lambda p: (_last_name(p["name"]) == _last_name(own["name"])) & (own["gender"].isNull() | (p["gender"] == own["gender"])) & ((p["name"] == own["name"]) | (own["name"] == _last_name(own["name"]))))
    longest = F.array_max(F.transform(same, lambda p: F.struct(F.length(p["name"]).alias("n"), p["name"].alias("name"), p["gender"].alias("gender"))))
    person = F.concat(longest["gender"], F.lit(" "), longest["name"])
    return F.when(kind.isin("card", "phone"), F.regexp_replace(mention, r"\D", "")).when(kind == "name", person).otherwise(F.lower(mention))


def _pick(options: list[str], digest: Column, at: int) -> Column:
    """One of 8 or 16 options, by the hexadecimal digit ``at`` of the digest."""
    return F.get(F.array(*[F.lit(o) for o in options]), (F.conv(F.substring(digest, at, 1), 16, 10).cast("int") % len(options)))


def _new_name(entity: Column, digest: Column) -> Column:
    """First and last name of the entity's gender and script."""
    names = F.when(F.lit(False), "")
    for (script, gender), first in FIRST_NAMES.items():
        last = F.initcap(F.concat(*[_pick(SYLLABLES[script], digest, at) for at in range(2, 7)]))
        cyrillic = entity.rlike(r"\p{IsCyrillic}")
        own = (cyrillic if script == "cyrillic" else ~cyrillic) & entity.startswith(gender)
        names = names.when(own, F.concat_ws(" ", _pick(first, digest, 1), last))
    return names


def _new_entity(kind: Column, entity: Column, secret: str, attempt: int) -> Column:
    """The surrogate of an entity in the entity's shared form."""
    digest = F.sha2(F.concat_ws("|", F.lit(secret), kind, entity, F.lit(str(attempt))), 256)
    more = F.concat(digest, F.sha2(digest, 256))
    digits = F.translate(more, "abcdef", "581746")
    byte = [(F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for k in range(4)]
    letters = F.translate(F.substring(digest, 1, 10), "0123456789", "ghijkmnpqr")
    return (
        F.when(kind == "email", F.concat(letters, F.lit("@mail.example."), F.regexp_extract(entity, r"\.([a-z]+)$", 1)))
        .when(kind == "ip", F.concat_ws(".", *byte))
        .when(kind == "secret", F.substring(F.repeat(more, F.ceil(F.length(entity) / 128).cast("int")), F.lit(1), F.length(entity)))
        .when(kind == "name", _new_name(entity, digest))
        .otherwise(F.substring(F.repeat(digits, 2), F.lit(1), F.length(entity)))
    )


def _dressed(kind: Column, mention: Column, new: Column) -> Column:
    """The surrogate in the layout and case of one mention."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    letters = F.sequence(F.lit(1), F.length(mention))

    def put(done: Column, i: Column) -> Column:
        old = F.substring(mention, i, F.lit(1))
        digit = old.between("0", "9")
        text = F.concat(done["text"], F.when(digit, F.substring(new, done["at"], F.lit(1))).otherwise(old))
        return F.struct(text.alias("text"), (done["at"] + digit.cast("int")).alias("at"))

    capitals = (mention == F.upper(mention)) & (mention != F.lower(mention))
    full = _person(mention)["name"].contains(" ")
    named = F.concat(F.regexp_extract(mention, f"^({TITLE})", 1), F.when(full, new).otherwise(_last_name(new)))
    new = F.when(kind == "name", named).otherwise(new)
    return F.when(kind.isin("card", "phone"), F.aggregate(letters, start, put)["text"]).when(capitals, F.upper(new)).otherwise(new)


def _exchanged(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, entity, surrogate) where entities of equal length take each other's place, for kinds that have no free one left.

    Only short numbers can run out, so such a group is no larger than their range.
    """
    group = Window.partitionBy("kind", F.length("entity")).orderBy(F.sha2(F.concat_ws("|", F.lit(secret), "entity"), 256))
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    other = F.coalesce(F.lead("entity").over(group), F.first("entity").over(whole))
    shifted = F.translate("entity", "0123456789", "1234567890")
    return entities.select("kind", "entity", F.when(other == F.col("entity"), shifted).otherwise(other).alias("surrogate"))


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """(kind, entity, surrogate) for distinct (kind, entity) rows; no two entities of a kind share one."""
    original = F.when(F.col("kind") == "name", F.substring("entity", 3, 1 << 30)).otherwise(F.col("entity"))
    waiting, done = entities, None
    for attempt in range(ATTEMPTS):
        tried = waiting.withColumn("surrogate", _new_entity(F.col("kind"), F.col("entity"), secret, attempt))
        taken = entities.select("kind", original.alias("surrogate"))
        taken = taken if done is None else taken.unionByName(done.select("kind", "surrogate"))
        first = F.row_number().over(Window.partitionBy("kind", F.lower("surrogate")).orderBy("entity"))
        taken = taken.select("kind", F.lower("surrogate").alias("_low")).distinct()
        free = tried.withColumn("_turn", first).where("_turn = 1").drop("_turn").withColumn("_low", F.lower("surrogate")).join(taken, ["kind", "_low"], "left_anti").drop("_low")
        free = stored(free.select("kind", "entity", "surrogate"), "surrogates")
        waiting = waiting.join(free, ["kind", "entity"], "left_anti")
        done = free if done is None else done.unionByName(free)
        if not waiting.limit(1).count():
            return done
    return done.unionByName(_exchanged(waiting, secret))


def replace_personal_data(df: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``df`` with surrogates in its texts, and ``n_replaced``, the number of mentions replaced.

    The same entity gets the same surrogate everywhere, also in later runs
    with the same ``secret`` unless a collision moved it. Texts without
    personal data stay as they are, NULL included. An existing ``n_replaced``
    column is replaced.
    """
    source = F.col(f"`{text}`")
    kept = df.select(*[f"`{c}`" for c in df.columns if c != "n_replaced"])
    # A cheap first look keeps most texts away from the long pattern.
    mentions = F.when(source.rlike(r"[0-9@]|" + NAME), F.regexp_extract_all(source, F.lit(ANY), F.lit(0)))
    found = kept.withColumn("_mentions", F.coalesce(mentions, F.array().cast("array<string>")))
    hit = found.where(F.size("_mentions") > 0).withColumn("_text", F.sha2(source, 256))
    # Names that a title introduces are looked for in the rest of their text as well.
    titled = F.array_distinct(F.filter("_mentions", lambda m: m.rlike(f"^{NAME}$")))
    known = F.flatten(F.transform(titled, lambda m: F.array(F.regexp_replace(m, f"^{TITLE}", ""), _last_name(m))))
    more = F.concat(F.lit(ANY + r"|(?<![\p{L}'-])(?:"), F.array_join(F.array_distinct(known), "|"), F.lit(r")(?![\p{L}'-])"))
    hit = hit.withColumn("_people", F.transform(titled, _person)).withColumn("_pattern", F.when(F.size(titled) > 0, more).otherwise(F.lit(ANY)))
    hit = hit.withColumn("_mentions", F.when(F.size("_people") > 0, F.regexp_extract_all(source, F.col("_pattern"), F.lit(0))).otherwise(F.col("_mentions")))
    parts = hit.select("_text", "_people", F.posexplode("_mentions").alias("at", "mention")).distinct()
    parts = parts.withColumn("kind", _kind(F.col("mention")))
    parts = stored(parts.withColumn("entity", _entity(F.col("kind"), F.col("mention"), F.col("_people"))).drop("_people"), "mentions")
    new = assign_surrogates(parts.select("kind", "entity").distinct(), secret)
    dressed = parts.join(new, ["kind", "entity"]).select("_text", F.struct("at", _dressed(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("new")).alias("part"))
    by_text = dressed.groupBy("_text").agg(F.array_sort(F.collect_list("part"))["new"].alias("_new"))
    between = F.split(source, F.col("_pattern"), -1)
    whole = F.array_join(F.flatten(F.zip_with(between, "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = hit.join(by_text, "_text").withColumn("_whole", whole)
    names = [F.col("_whole").alias(text) if c == text else F.col(f"`{c}`") for c in kept.columns]
    rest = found.where(F.size("_mentions") == 0).select(*[f"`{c}`" for c in kept.columns], F.lit(0).alias("n_replaced"))
    return changed.select(*names, F.size("_mentions").alias("n_replaced")).unionByName(rest)
