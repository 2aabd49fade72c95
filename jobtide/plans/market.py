"""Reports on the job market for dashboards: employers, totals, pay, skills and titles.

Each takes (spark, folder) over the input tables. Texts are written by hand in many forms, so they are compared
folded: once per distinct text where that is much less than once per row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.functions.offers import company_name, fold_case, fold_text, fold_words, mean_pay, pay_amounts, pay_period, requirement_skills
from jobtide.functions.text import clean_text
from jobtide.plans import jobs
from jobtide.plans.reports import with_province
from jobtide.schema import SD, SNAPSHOT_COLUMNS, VALUE_COLUMNS
from jobtide.sources.drops import skip_bad_drops
from jobtide.sources.tables import read_table
from jobtide.sources.workspace import stored


def company_hiring(spark: SparkSession, folder: str) -> DataFrame:
    """How many offers each company listed for the first time, listed again and took down, week by week.

    An offer's weeks, at most as many as the data spans, tell all of its events: one for each week in which it is
    listed, and one for the week after if it isn't listed then.
    """
    good = skip_bad_drops(read_table(spark, folder, "offer_drops"))
    last_week = good.agg(F.trunc(F.max("Fecha"), "week")).first()[0]
    weeks = good.groupBy(*VALUE_COLUMNS).agg(F.collect_set(F.trunc("Fecha", "week")).alias("weeks"))

    def events(week: Column) -> Column:
        count = lambda flag: flag.cast("long")
        again = F.array_contains("weeks", F.date_sub(week, 7))
        first = week == F.array_min("weeks")
        listed = F.struct(week.alias("week"), F.lit(1).cast("long").alias("listed"), count(first).alias("first_listed"),
                          count(~first & ~again).alias("relisted"), F.lit(0).cast("long").alias("gone"))
        none = F.lit(0).cast("long")
        gone = F.struct(F.date_add(week, 7).alias("week"), none.alias("listed"), none.alias("first_listed"), none.alias("relisted"),
                        count(~F.array_contains("weeks", F.date_add(week, 7))).alias("gone"))
        return F.array(listed, gone)

    found = weeks.select(company_name("Empresa").alias("company"), F.explode(F.flatten(F.transform("weeks", events))).alias("e")).select("company", "e.*")
    counts = ["listed", "first_listed", "relisted", "gone"]
    return (found.filter(F.col("company").isNotNull() & (F.col("week") <= F.lit(last_week)) & (F.col("listed") + F.col("gone") > 0))
            .groupBy("company", "week").agg(*[F.sum(c).alias(c) for c in counts]))


def dashboard_totals(spark: SparkSession, folder: str, run_date: str = jobs.RUN_DATE) -> DataFrame:
    """Live offers and hiring companies by portal, province and work mode, with every subtotal.

    Offers are counted by all three and the company first; the subtotals are built from those counts.
    """
    parts = ["platform", "province", "mode"]
    offers = jobs.merge_daily(spark, folder, run_date).select(*VALUE_COLUMNS).distinct()
    mode = fold_case("Modalidad")
    counted = (offers.groupBy("Plataforma", "Provincia", "Modalidad", "Empresa").agg(F.count("*").alias("n"))
               .withColumns({"mode": F.when(mode == "", SD.lower()).otherwise(F.coalesce(mode, F.lit(SD.lower()))), "company": company_name("Empresa")}))
    named = with_province(counted, read_table(spark, folder, "provinces")).withColumnRenamed("Plataforma", "platform")
    grouped_by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in parts])
    return (named.cube(*parts).agg(grouped_by.alias("grouped_by"), F.sum("n").alias("offers"), F.count_distinct("company").alias("companies"))
            .select("grouped_by", *parts, "offers", "companies"))


def pay_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs that were listed again with another salary: both amounts, periods and dates.

    A job's days are compared in order. One that shows several salaries tells nothing and is passed over. Amounts are compared as
    decimals, so that no rounding makes a change.
    """
    job = ["site_id", "Plataforma", "Oferta_Empleo", "Empresa", "Localidad"]
    good = skip_bad_drops(read_table(spark, folder, "offer_drops"))
    named = [F.coalesce(~fold_case(c).isin("", SD.lower()), F.lit(False)) for c in ("Oferta_Empleo", "Empresa")]
    listed = good.filter(named[0] & named[1]).select(*job, "Fecha", "Salario").distinct()
    amounts = pay_amounts("Salario")
    exact = F.aggregate(F.transform(amounts, lambda a: a.try_cast("decimal(38,16)")), F.lit(0).cast("decimal(38,16)"), lambda a, b: (a + b).cast("decimal(38,16)"))
    # Twice the mean, which needs no division.
    paid = (listed.withColumn("pay", F.struct((exact * F.when(F.size(amounts) == 1, 2).otherwise(1)).cast("decimal(38,16)").alias("twice"), pay_period("Salario").alias("period")))
            .withColumn("amount", mean_pay(amounts)).filter(F.col("amount").isNotNull() & F.col("pay.period").isNotNull()))
    days = (paid.groupBy(*job, "Fecha").agg(F.min("pay").alias("pay"), F.max("pay").alias("other"), F.min("amount").alias("amount"))
            .filter(F.col("pay") == F.col("other")))
    order = Window.partitionBy(*job).orderBy("Fecha")
    before = F.lag(F.struct("Fecha", "pay", "amount")).over(order)
    return (days.withColumn("old", before).filter(F.col("old.pay") != F.col("pay"))
            .select(*job, F.col("old.Fecha").alias("old_date"), F.col("old.amount").alias("old_pay"), F.col("old.pay.period").alias("old_period"),
                    F.col("Fecha").alias("new_date"), F.col("amount").alias("new_pay"), F.col("pay.period").alias("new_period")))


#: A run of characters that belong to one name, as in 'c++' or 'c#'; every other character stands alone.
_NAME = r"[\p{L}\p{Nd}+#]"


def _tokens(c) -> Column:
    return F.regexp_extract_all(fold_words(c), F.lit(f"(?s){_NAME}+|."), F.lit(0))


def title_phrases(titles: DataFrame, lengths: DataFrame) -> DataFrame:
    """(title, phrase): what each title says in as many tokens as any of `lengths`, a single row with that array, and where a skill may stand.

    No phrase begins or ends with white space, as no skill does.
    """
    token = lambda i: F.get("_all", i)
    inside = lambda i: F.coalesce(token(i).rlike(_NAME), F.lit(False))
    # A token such as '.' may follow or precede a name directly; a name never touches another.
    free = lambda i, n: (inside(i) | ~inside(i - 1)) & (inside(i + n - 1) | ~inside(i + n)) & (token(i) != " ") & (token(i + n - 1) != " ")
    of_length = lambda n: F.transform(F.filter(F.sequence(F.lit(0), F.size("_all") - n), lambda i: free(i, n)), lambda i: F.array_join(F.slice("_all", i + 1, n), ""))
    phrases = F.flatten(F.transform(F.filter("lengths", lambda n: n <= F.size("_all")), of_length))
    cut = titles.select("title", _tokens("title").alias("_all")).crossJoin(F.broadcast(lengths))
    return cut.select("title", F.explode(F.array_distinct(phrases)).alias("phrase"))


def named_skills(titles: DataFrame, skills: DataFrame) -> DataFrame:
    """(title, skills): the known `skill`s that each `title` names as a whole, whatever its case, accents and white space.

    Titles and skills are cut into tokens. Every phrase of a title that is as long as some skill is looked up as a whole, so
    titles and skills meet in a join on equal texts, whose rows stay small however long a title is.
    """
    known = skills.select("skill", _tokens("skill").alias("_own")).filter(F.size("_own") > 0)
    lengths = known.agg(F.collect_set(F.size("_own")).alias("lengths"))
    return (title_phrases(titles, lengths).join(known.select("skill", F.array_join("_own", "").alias("phrase")), "phrase")
            .groupBy("title").agg(F.collect_set("skill").alias("skills")))


def known_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Every skill that any good drop lists as a requirement."""
    listed = skip_bad_drops(read_table(spark, folder, "offer_drops")).select("Requisitos").distinct()
    return listed.select(F.explode(requirement_skills("Requisitos")).alias("skill")).distinct()


def skill_tags(spark: SparkSession, folder: str, run_date: str = jobs.RUN_DATE) -> DataFrame:
    """Live offers with the skills they ask for: those listed as requirements, and known ones that the title names."""
    live = jobs.merge_daily(spark, folder, run_date)
    titles = live.select(F.col("Oferta_Empleo").alias("title")).filter("title is not null").distinct()
    # Stored, the known skills are seen to be few, so titles needn't be shuffled to meet them.
    tags = named_skills(titles, stored(known_skills(spark, folder), "skills")).select(F.col("title").alias("Oferta_Empleo"), F.col("skills").alias("_named"))
    none = F.array().cast("array<string>")
    skills = F.array_sort(F.array_union(requirement_skills("Requisitos"), F.coalesce("_named", none)))
    return live.join(tags, "Oferta_Empleo", "left").select(*SNAPSHOT_COLUMNS, skills.alias("skills"))


def title_groups(titles: DataFrame) -> DataFrame:
    """Adds `_key` to rows of (Oferta_Empleo, offers): equal for titles that differ only in case, accents, white space and gender forms.

    A word written as 'camarero/a' in any title shows that it has a feminine. There, and where the word stands alone, it counts as that.
    """
    both = r"\p{L}{3,}+/as?(?!\p{L})"
    tokens = titles.withColumn("_tokens", F.regexp_extract_all(fold_words("Oferta_Empleo"), F.lit(rf"{both}|\p{{L}}++|[^\p{{L}}]++"), F.lit(0)))
    words = tokens.select("Oferta_Empleo", F.explode(F.array_distinct("_tokens")).alias("_token"))
    gendered = words.filter(F.col("_token").rlike(f"^{both}$")).select(F.substring_index("_token", "/", 1).alias("_token")).distinct()
    found = words.join(gendered, "_token").groupBy("Oferta_Empleo").agg(F.collect_set("_token").alias("_alone"))

    def feminine(word: Column) -> Column:
        return (F.when(word.rlike("[oe]s$"), F.regexp_replace(word, "[oe]s$", "as")).when(word.rlike("[oe]$"), F.regexp_replace(word, "[oe]$", "a"))
                .otherwise(F.concat(word, F.lit("a"))))

    def read(token: Column) -> Column:
        is_gendered = token.rlike(f"^{both}$") | F.coalesce(F.array_contains("_alone", token), F.lit(False))
        return F.when(is_gendered, feminine(F.substring_index(token, "/", 1))).otherwise(token)

    return tokens.join(found, "Oferta_Empleo", "left").withColumn("_key", F.array_join(F.transform("_tokens", read), "")).drop("_tokens", "_alone")


def title_variants(spark: SparkSession, folder: str, run_date: str = jobs.RUN_DATE) -> DataFrame:
    """Every live offer title with the most frequent spelling of it, as a lookup."""
    offers = jobs.merge_daily(spark, folder, run_date).select(*VALUE_COLUMNS).distinct()
    titles = offers.filter(F.col("Oferta_Empleo").isNotNull()).groupBy("Oferta_Empleo").agg(F.count("*").alias("offers"))
    group = Window.partitionBy("_key")
    best = F.min(F.struct(-F.col("offers"), "Oferta_Empleo")).over(group)
    return title_groups(titles).select("Oferta_Empleo", best["Oferta_Empleo"].alias("form"), F.count("*").over(group).alias("variants"), "offers")


def repair_provinces(places: DataFrame, provinces: DataFrame) -> DataFrame:
    """(Provincia, Localidad, province, how) for every pair of `places`: the known province that is meant, by the first rule that finds any.

    name: it is written as such. cut: only its last words are there. town: the province column holds a town, whole or torn at a hyphen, which
    stands beside its province elsewhere. typo: one character is missing, too many or wrong. A rule that finds several names
    decides for none. Every rule is a join on equal keys. For typos these are the texts with any one
    character left out: texts that differ in one character share such a key.
    """
    names = provinces.select("name", fold_text("name").alias("key")).distinct()
    given = places.select("Provincia", "Localidad").distinct().withColumn("_key", fold_text("Provincia"))
    given = given.withColumn("_key", F.when(~F.col("_key").isin("", SD.lower()), F.col("_key")))

    def rule(found: DataFrame, how: str) -> DataFrame:
        return found.groupBy("_key").agg(F.collect_set("name").alias(f"_{how}"))

    by_name = rule(names.select(F.col("key").alias("_key"), "name"), "name")
    words = F.split("key", " ")
    ends = F.transform(F.sequence(F.lit(2), F.size(words)), lambda i: F.array_join(F.slice(words, i, F.size(words)), " "))
    by_end = rule(names.filter(F.size(words) > 1).select(F.explode(ends).alias("_key"), "name"), "cut")

    lengths = names.agg(F.min(F.length("key")).alias("least"), F.max(F.length("key")).alias("most")).first()
    shortened = lambda c: F.array_distinct(F.concat(F.array(c), F.transform(
        F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))))
    near = F.length("_key").between((lengths.least or 0) - 1, (lengths.most or 0) + 1)
    typos = given.select("_key").distinct().filter(near & (F.length("_key") > 0)).withColumn("_short", F.explode(shortened(F.col("_key"))))
    by_typo = rule(typos.join(names.filter("key != ''").withColumn("_short", F.explode(shortened(F.col("key")))), "_short").filter(F.levenshtein("_key", "key") == 1), "typo")

    known = given.join(by_name, "_key", "left")
    towns = (known.filter(F.size("_name") == 1).select(fold_text("Localidad").alias("_town"), F.get("_name", 0).alias("name"))
             .groupBy("_town").agg(F.collect_set("name").alias("_names")))
    torn = fold_text(F.concat(clean_text("Localidad"), F.lit("-"), clean_text("Provincia")))
    matched = (known.join(by_end, "_key", "left").join(by_typo, "_key", "left").withColumn("_torn", F.when(F.col("_key").isNotNull(), torn))
               .join(towns.select(F.col("_town").alias("_key"), F.col("_names").alias("_as_town")), "_key", "left")
               .join(towns.select(F.col("_town").alias("_torn"), F.col("_names").alias("_as_torn")), "_torn", "left"))
    none = F.array().cast("array<string>")
    found = {"name": F.col("_name"), "cut": F.col("_cut"), "town": F.array_union(F.coalesce("_as_town", none), F.coalesce("_as_torn", none)), "typo": F.col("_typo")}
    first = F.coalesce(*[F.when(F.size(f) > 0, F.struct(f.alias("names"), F.lit(how).alias("how"))) for how, f in found.items()])
    chosen = matched.withColumn("_found", first)
    return chosen.select("Provincia", "Localidad", F.when(F.size("_found.names") == 1, F.get("_found.names", 0)).alias("province"), F.col("_found.how").alias("how"))


def province_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The province meant by every province and town text of the good drops."""
    return repair_provinces(skip_bad_drops(read_table(spark, folder, "offer_drops")), read_table(spark, folder, "provinces"))
