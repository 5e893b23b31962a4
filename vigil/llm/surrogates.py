"""Replace personal data and secrets by keyed surrogates of the same kind.

Entities are found by pattern and reduced to a canonical form: a phone number
written in two ways, or a surname after two titles, is one entity and gets one
surrogate everywhere. Surrogates come from a keyed hash. They are checked
against each other and against the real entities over the whole corpus, and
drawn anew until all are distinct. Everything is DataFrame functions; the
entity tables are ordinary distributed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import stored

FEMALE, MALE, EITHER = "Mrs|Ms|Miss|Frau|Madame|Señora", "Mr|Herr|Monsieur|Señor", "Dr|Prof|Professor"
TITLE = rf"(?:{FEMALE}|{MALE}|{EITHER})\.? "
#: Common given names, by which a person is known without a title.
WOMEN = ("Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Lisa|Nancy|Margaret|Sandra|Ashley|Emily|Anna|Laura|Julia|Maria|"
         "Sophie|Claire|Camille|Isabelle|Carmen|Lucía|Sofía|Ursula|Monika|Petra")
MEN = ("James|Robert|John|Michael|David|William|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Anthony|Steven|Paul|Andrew|Kevin|Brian|George|Peter|"
       "Pierre|Jacques|Philippe|Antonio|José|Carlos|Miguel|Hans|Klaus|Stefan")
#: A capitalised name, also O'Brien or Smith-Jones, but without a possessive ending.
NAME = r"\p{Lu}(?:\p{L}+(?:['’-]\p{L}{2,})*|['’]\p{L}{2,})"
#: Chinese surnames. Where one is also the end of a common word, the name starts after it.
HAN_SURNAMES = ("王李张刘陈杨赵黄周吴徐孙胡朱高林何郭马罗梁宋郑谢韩唐冯于董萧程曹袁邓许傅沈曾彭吕苏卢蒋蔡贾丁魏薛叶阎余潘杜戴夏钟汪田任姜范方石姚谭廖邹熊金陆郝孔白崔康毛邱秦江史顾侯邵孟龙万段雷钱汤尹黎易常武乔贺赖龚文")
HAN_DOUBLE = "欧阳|司马|上官|诸葛|司徒|夏侯"
HAN_NAME = rf"(?:{HAN_DOUBLE}|(?<![感谢多致答])谢|(?<![对关由位至等属])于|[{HAN_SURNAMES.replace('谢', '').replace('于', '')}])[一-鿿]{{1,2}}"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    # With an area code, in brackets or not; international in one piece; international in groups of any length.
    "phone": r"(?<!\d)(?:\+?\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<!\d)(?:\+?\d{1,3}[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)"
             r"|\+\d{7,15}(?!\d)|\+\d(?:[ ./()-]{0,2}\d){6,14}(?!\d)|\+\d{1,3}(?:[ .-]\d{2,4}){2,4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "name": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{TITLE}{NAME}(?: {NAME})?|(?:{WOMEN}|{MEN}) {NAME})|(?=[一-鿿]){HAN_NAME}(?:先生|女士)",
    "secret": r"(?<=[=: \"'])(?<=(?i:password|passwd|token|secret|api_key) ?[=:] ?[\"']?)[A-Za-z0-9+/_-]{8,}",
}
#: All of them. Most characters can't begin a match, so each pattern first looks at one character.
ANY = "|".join([PATTERNS["email"], r"(?=[\d+(])(?:" + "|".join(PATTERNS[k] for k in ("ip", "phone", "ssn", "card")) + ")", PATTERNS["name"], PATTERNS["secret"]])

#: Sixteen parts each, chosen by one hex digit of the hash.
SYLLABLES = "ba de fi go ka le mi no pa re si to va we lu do".split()
HAN_GIVEN = {"female": "芳娜敏静丽艳娟霞玲桂英华慧巧美雅秀珍莉兰凤洁梅琳素云莲真环雪荣爱", "male": "伟强磊军勇杰涛明超刚平辉鹏斌波宇浩凯健俊帆旭宁龙林志国建峰海山仁"}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """The checksum of payment card numbers; a valid one is divisible by ten."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))


def mention_kind(mention: Column) -> Column:
    """The kind of a match; null for long numbers that fail the card checksum."""
    whole = lambda name: mention.rlike(f"^(?:{PATTERNS[name]})$")
    return (F.when(F.contains(mention, F.lit("@")), "email").when(whole("name"), "name").when(whole("ip"), "ip")
            .when(whole("phone"), "phone").when(whole("ssn"), "ssn")
            .when(whole("card"), F.when(luhn_sum(_digits(mention)) % 10 == 0, "card")).otherwise("secret"))


def phone_number(mention: Column) -> Column:
    """The digits of a phone number without what some spellings leave out: the trunk zero "(0)" and North America's country code."""
    digits = _digits(F.replace(mention, F.lit("(0)"), F.lit("")))
    return F.when(digits.rlike(r"^1[2-9]\d{9}$"), F.substring(digits, 2, 10)).otherwise(digits)


def _parts(mention: Column, kind: Column) -> Column:
    """The entities of a mention as ``(kind, value)``: one, or a given name and a surname."""
    part = lambda k, v: F.struct((k if isinstance(k, Column) else F.lit(k)).alias("kind"), v.alias("value"))
    gender = (F.when(mention.rlike(f"^(?:{FEMALE})\\b|^(?:(?:{EITHER})\\.? )?(?:{WOMEN}) |女士$"), "female")
              .when(mention.rlike(f"^(?:{MALE})\\b|^(?:(?:{EITHER})\\.? )?(?:{MEN}) |先生$"), "male").otherwise("given"))
    names = F.split(F.lower(F.translate(F.regexp_replace(mention, f"^{TITLE}", ""), "’", "'")), " ")
    latin = F.when(F.size(names) > 1, F.array(part(gender, names[0]), part("family", names[1]))).otherwise(F.array(part("family", names[0])))
    han = F.array(part(F.concat(F.lit("han-"), gender), F.regexp_replace(mention, "先生$|女士$", "")))
    return (F.when(kind == "name", F.when(mention.rlike("先生$|女士$"), han).otherwise(latin))
            .when(kind == "email", F.array(part("email", F.lower(mention)))).when(kind.isin("ip", "secret"), F.array(part(kind, mention)))
            .when(kind == "phone", F.array(part(kind, phone_number(mention))))
            .otherwise(F.array(part(kind, _digits(mention)))))


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A value of the same kind from a keyed hash; names get longer with each attempt."""
    draw = lambda n: F.sha2(F.concat_ws("\0", F.lit(key), F.lit(str(n)), kind, value, attempt.cast("string")), 256)
    hexa = draw(0)
    number = F.translate(hexa, "abcdef", "274836")
    of = lambda parts, n: F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: F.element_at(
        F.array(*map(F.lit, parts)), F.conv(F.substr(hexa, i, F.lit(1)), 16, 10).cast("int") + 1)), "")
    han = lambda characters, i: F.substr(F.lit(characters), (F.conv(F.substr(hexa, 2 * i + 1, F.lit(2)), 16, 10).cast("int") % len(characters)) + 1, F.lit(1))
    han_name = lambda gender: F.concat(han(HAN_SURNAMES, F.lit(0)), F.array_join(F.transform(
        F.sequence(F.lit(1), attempt.cast("int") + 2), lambda i: han(HAN_GIVEN[gender], i)), ""))
    size = F.length(value)
    octet = lambda i: (F.conv(F.substring(hexa, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    digits = F.substr(number, F.lit(1), size)
    body = F.substr(digits, F.lit(1), size - 1)
    # The first digit stays: it tells a card's network and begins a phone's country code.
    lead = lambda x: F.concat(F.substring(value, 1, 1), F.substr(x, F.lit(2), size))
    card = F.concat(lead(body), ((10 - luhn_sum(F.concat(lead(body), F.lit("0"))) % 10) % 10).cast("string"))
    return (F.when(kind == "email", F.concat(F.translate(F.substring(hexa, 1, 12), "0123456789", "ghijklmnop"), F.lit("@example.org")))
            .when(kind == "ip", F.concat_ws(".", *map(octet, range(4)))).when(kind == "card", card)
            .when(kind == "phone", lead(digits)).when(kind == "ssn", digits)
            .when(kind == "secret", F.substr(F.repeat(F.concat(hexa, draw(2)), F.ceil(size / 128).cast("int")), F.lit(1), size))
            .when(kind == "family", of(SYLLABLES, attempt + 3)).when(kind == "female", F.concat(of(SYLLABLES, attempt + 2), F.lit("na")))
            .when(kind == "male", F.concat(of(SYLLABLES, attempt + 2), F.lit("n")))
            .when(kind == "given", F.concat(of(SYLLABLES, attempt + 2), F.lit("ri")))
            .when(kind == "han-female", han_name("female")).otherwise(han_name("male")))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, value, surrogate`` for distinct entities ``kind, value``, without collisions.

    A surrogate that another entity has too, or that is itself a real entity,
    is drawn again for all but the smallest of its entities.
    """
    now = stored(entities.withColumn("attempt", F.lit(0)), "entities")
    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        drawn = now.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        owner = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct(-F.col("attempt"), "value")).alias("owner"))
        checked = drawn.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").withColumn(
            "clash", F.col("real").isNotNull() | (F.col("owner.value") != F.col("value")))
        checked = stored(checked.select("kind", "value", "attempt", "surrogate", "clash"), "surrogates")
        if checked.where("clash").isEmpty():
            return checked.select("kind", "value", "surrogate")
        now = checked.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _written(mention: Column, kind: Column, found: Column) -> Column:
    """The surrogates in the mention's own format: its separators, country code, title and capitals."""
    one, trunk = found[0], F.replace(mention, F.lit("(0)"), F.lit("\1"))
    # A number written with the country code 1 has one digit more than its surrogate.
    one = F.when((kind == "phone") & (F.length(_digits(trunk)) > F.length(one)), F.concat(F.lit("1"), one)).otherwise(one)
    filled = F.aggregate(F.split(F.when(kind == "phone", trunk).otherwise(mention), ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), lambda s, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(s["out"], F.substr(one, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))).otherwise(
        F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: F.replace(s["out"], F.lit("\1"), F.lit("(0)")))
    title, latin = F.regexp_extract(mention, f"^{TITLE}", 0), F.initcap(F.array_join(found, " "))
    shouted = ~F.regexp_replace(mention, f"^{TITLE}", "").rlike(r"\p{Ll}")
    name = F.when(mention.rlike("先生$|女士$"), F.concat(one, F.regexp_extract(mention, "先生$|女士$", 0))).otherwise(
        F.concat(title, F.when(shouted, F.upper(latin)).otherwise(latin)))
    upper = (mention == F.upper(mention)) & mention.rlike("[A-Z]")
    return F.when(kind == "name", name).when(kind.isin("phone", "card", "ssn"), filled).when(upper, F.upper(one)).otherwise(one)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace mail and IP addresses, phone, card and social security numbers, names of persons and secrets.

    Persons are known by a title or, in Latin script, by a common given name.

    Returns ``doc_id, text, n_replaced``. Equal entities get equal surrogates in
    all documents, different ones different surrogates; another ``key`` gives
    other surrogates. Names keep title, gender and script (Latin or Chinese),
    card numbers stay valid, numbers keep their separators.

    A null text stays null with nothing replaced. Rows with a null id and
    repeated rows are treated like any other. An empty table gives no rows.
    """
    text = docs[text_col].cast("string")
    rows = docs.select(docs[id_col].alias("doc_id"), text.alias("text"))
    having = stored(rows.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))).alias("mention"))
                    .distinct().withColumn("kind", mention_kind(F.col("mention"))).where("kind is not null"), "mentions")
    parts = having.select("mention", "kind").distinct().select(
        "mention", F.col("kind").alias("of"), F.posexplode(_parts(F.col("mention"), F.col("kind"))).alias("place", "part")).select(
        "mention", "of", "place", "part.*")
    # After a title for either gender, a given name counts as in the mentions that tell.
    known = parts.where(F.col("kind").isin("female", "male")).groupBy("value").agg(F.min("kind").alias("known")).withColumn("kind", F.lit("given"))
    parts = stored(parts.join(known, ["kind", "value"], "left").select(
        "mention", "of", "place", F.coalesce("known", "kind").alias("kind"), "value"), "mention-parts")
    found = distinct_surrogates(parts.select("kind", "value").distinct(), key)
    written = parts.join(found, ["kind", "value"]).groupBy("mention", "of").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "surrogate"))), lambda x: x["surrogate"]).alias("found"))
    written = written.select("mention", _written(F.col("mention"), F.col("of"), F.col("found")).alias("new"))
    by_doc = having.join(written, "mention").groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("mention", "new"))).alias("new"))
    joined = rows.join(by_doc.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left")
    mentions = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    new = F.transform(mentions, lambda m: F.coalesce(F.element_at("new", m), m))
    rebuilt = F.array_join(F.flatten(F.zip_with(F.split("text", ANY, -1), new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(mentions, lambda m: F.element_at("new", m).isNotNull()))
    return joined.select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
                         F.when(F.col("new").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))


def surrogate_report(spark: SparkSession, data_dir: str, key: str = "vigil") -> DataFrame:
    """All ``documents`` with their personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
