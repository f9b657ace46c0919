"""Quality rules that clean line by line, then judge what is left.

Lines that look like symbol noise, shouting, navigation or boilerplate are
removed first; a document is rejected only if it loses too much of its text
that way.  Good documents with a licence line or a menu therefore stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Marks of symbol noise; ordinary prose has next to none.
SYMBOLS = r"[#*$%&|<>]"
#: Separators between the entries of a menu or a breadcrumb.
SEPARATORS = "[|»›·•>]"
#: How lines begin that sites repeat on every page, in the languages of the corpus.
BOILERPLATE_STARTS = (
    r"all rights reserved", r"copyright\b", r"©", r"cookie (policy|settings)", r"accept (all )?cookies",
    r"privacy policy", r"terms of (use|service)", r"(please )?enable javascript", r"skip to (main )?content",
    r"share (this|on)\b", r"read more\b", r"subscribe\b", r"sign (in|up)\b", r"log ?in\b", r"back to top",
    r"alle rechte vorbehalten", r"(alle )?cookies (akzeptieren|zulassen)", r"cookie-einstellungen",
    r"datenschutz(erklärung|hinweise)?\b", r"impressum\b", r"nutzungsbedingungen", r"(bitte )?javascript aktivieren",
    r"zum (haupt)?inhalt springen", r"(jetzt )?(anmelden|abonnieren)\b", r"weiterlesen\b", r"nach oben\b",
    r"tous droits réservés", r"(tout )?accepter (tous )?les cookies", r"gérer les cookies",
    r"politique de confidentialité", r"mentions légales", r"conditions (générales )?d.utilisation",
    r"aller au contenu", r"(se connecter|s.inscrire|s.abonner)\b", r"lire la suite", r"haut de page",
    r"todos los derechos reservados", r"(aceptar|configurar) (todas )?(las )?cookies", r"política de (privacidad|cookies)",
    r"aviso legal", r"(condiciones|términos) de uso", r"(ir|saltar) al contenido",
    r"(iniciar sesión|regístrate|suscríbete|suscribirse)", r"(leer más|seguir leyendo)\b", r"volver arriba")
BOILERPLATE = r"(?iu)^\s*(" + "|".join(BOILERPLATE_STARTS) + r")[^.!?]{0,40}[.!?]?\s*$"
WINDOW = 8  # words


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text that is not null."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def noisy_symbols(line: Column, words: Column) -> Column:
    """Punctuation: over one symbol, or ``!!``, for every four words."""
    return (F.regexp_count(line, F.lit(r"[#*$%&<>]+|!!+")) * 4 > words)


def navigation(line: Column, words: Column) -> Column:
    """Two separators or more, and one for every five words."""
    return let(F.regexp_count(line, F.lit(SEPARATORS)), lambda n: (n >= 2) & (n * 5 >= words))


def stuttering(line: Column, words: Column) -> Column:
    """Over a quarter of the words are followed by themselves, in six words or more."""
    again = F.regexp_count(line, F.lit(r"(?<!\S)(\S++)(?=\s+\1(?!\S))"))
    return (words >= 6) & (again * 4 > words)


def good_lines(lines: Column) -> Column:
    """The lines that pass every rule.  Lines without words are kept as they are."""
    def good(line: Column) -> Column:
        return let(F.regexp_count(line, F.lit(WORD)), lambda n: (n == 0) | ~(
            noisy_symbols(line, n) | navigation(line, n) | stuttering(line, n)
            | line.rlike(BOILERPLATE)))
    return F.filter(lines, good)


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
        lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))).otherwise(
            F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    return let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measure(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of the whole text (null: none), all of them long.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier one; ``n_repeat_words``, see :func:`repeated_words`.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return df.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.n_words"), "word_chars": F.col("_counts.word_chars"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counts.n_repeat_words")}).drop("_counts")


def clean_lines(df: DataFrame, text_col: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Add ``clean_text``, ``lost`` (0 to 1) and ``quality_kept`` to ``df``.

    ``clean_text`` holds the lines that pass; ``lost`` is the share of the
    text's characters that went with the others, counting only the first of
    equal lines as kept text.  Documents that lose more than ``max_lost`` are
    rejected, and so are those without words (null texts: ``clean_text`` is
    null).  Texts of any length are judged whole, and repeated rows alike.  Existing columns of the new names are replaced.
    """
    text = F.col(f"`{text_col}`")
    judged = let(good_lines(F.split(text, "\n")), lambda kept: F.struct(
        F.array_join(kept, "\n").alias("text"),
        F.length(F.array_join(F.array_distinct(kept), "\n")).alias("distinct")))
    lost = 1 - F.col("_judged.distinct") / F.greatest(F.lit(1), F.length(text))
    return (df.withColumn("_judged", judged)
            .withColumn("lost", F.coalesce(lost, F.lit(0.0)))
            .withColumn("quality_kept", F.coalesce(
                (F.col("lost") <= max_lost) & F.col("_judged.text").rlike(WORD), F.lit(False)))
            .withColumn("clean_text", F.col("_judged.text")).drop("_judged"))
