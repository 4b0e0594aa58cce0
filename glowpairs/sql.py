"""DuckDB reference SQL of the jobs in `plans.tables`, over the tables as named views.

Each statement restates what a job computes in another engine, from the same rules; the
tests compare the two. Constants live beside the operators they restate.
"""

from __future__ import annotations

from .config import (COMPLAINT_PHRASES, CONCERN_LEXICON, DEFAULT, PAIR_SYSTEM_PROMPT, SKIN_LEXICON,
                     TRAINING_SYSTEM_PROMPT)
from .operators import catalog as cat
from .operators import insights, repair
from .operators import reviews as rev


def _contains_any(expr: str, phrases) -> str:
    return "(" + " or ".join(f"contains({expr}, '{p}')" for p in phrases) + ")"


def _skin_list(text: str) -> str:
    items = ", ".join(f"case when {_contains_any(f'lower({text})', ph)} then '{label}' end"
                      for label, ph in SKIN_LEXICON)
    return f"list_filter([{items}], lambda x: x is not null)"


def _concern(text: str) -> str:
    whens = " ".join(f"when {_contains_any(f'lower({text})', ph)} then '{label}'"
                     for label, ph in CONCERN_LEXICON)
    return f"case {whens} end"


TAG_SKIN_TYPES_SQL = f"""
select product_id, clean_text,
       case when len({_skin_list('clean_text')}) > 0 then {_skin_list('clean_text')} end as skin_types
from ({rev.CLEAN_REVIEWS_SQL})
"""

RATE_BY_SKIN_TYPE_SQL = f"""
with d as (
  select product_id, clean_text, coalesce(avg(rating), 3.0) as rating, {_skin_list('clean_text')} as labels
  from ({rev.USABLE_REVIEWS_SQL}) where product_id in (select product_id from ({cat.CLEAN_CATALOG_SQL})) group by 1, 2
), l as (select distinct product_id, unnest(labels) as skin_type from d)
select product_id, skin_type, count_if(list_contains(labels, skin_type)) as reviews,
       avg(rating) filter (list_contains(labels, skin_type)) as avg_rating,
       count_if(not list_contains(labels, skin_type)) as other_reviews,
       avg(rating) filter (not list_contains(labels, skin_type)) as other_avg_rating,
       case when round(avg(rating) filter (list_contains(labels, skin_type)), 1) >= 4 then 'positive'
            when round(avg(rating) filter (list_contains(labels, skin_type)), 1) >= 3 then 'mixed' else 'negative' end as verdict
from l join d using (product_id) group by 1, 2
"""

TAG_CONCERN_SQL = f"""
select product_id, clean_text, {_concern('clean_text')} as concern from ({rev.CLEAN_REVIEWS_SQL})
"""

JOIN_CATALOG_SQL = cat.JOIN_CATALOG_SQL_TEMPLATE.format(reviews=rev.CLEAN_REVIEWS_SQL,
                                                        catalog=cat.CLEAN_CATALOG_SQL)

PLACEHOLDER_CATALOG_SQL = f"""
select product_id, clean_text, rating, 'Unknown Product' as product_title,
       cast(null as varchar) as price_raw, cast(null as float) as price_num,
       'unknown' as budget_tier, cast(null as varchar) as store
from ({rev.CLEAN_REVIEWS_SQL})
"""

TAGGED_JOINED_SQL = f"""
select j.*, {_skin_list('j.clean_text')} as skin_list, {_concern('j.clean_text')} as concern
from ({JOIN_CATALOG_SQL}) j
"""

AGGREGATE_PRODUCTS_SQL = f"""
select product_id, max(product_title) as title, max(price_raw) as price_raw,
       max(budget_tier) as budget_tier, avg(rating) as avg_rating, count(*) as review_count,
       count_if(verified_purchase) as verified_count, count_if(rating >= 4) as pos_count,
       count_if(rating <= 2) as neg_count
from ({TAGGED_JOINED_SQL}) group by product_id
"""

FILTER_MIN_REVIEWS_SQL = f"select * from ({AGGREGATE_PRODUCTS_SQL}) where review_count >= 5"

_PCT = """trunc(verified_count / review_count * 100)::int as verified_pct,
       trunc(pos_count / review_count * 100)::int as pos_pct,
       round_even(pos_count / review_count * 100, 0)::int as pos_pct_rounded"""

PRODUCT_PERCENTAGES_SQL = f"""
select product_id, review_count, {_PCT} from ({FILTER_MIN_REVIEWS_SQL})
"""


def _vote_sql(kind: str) -> str:
    lex = SKIN_LEXICON if kind == "skin" else CONCERN_LEXICON
    if kind == "skin":
        counts = ", ".join(f"count_if(list_contains(skin_list, '{label}')) as c{i}"
                           for i, (label, _) in enumerate(lex))
    else:
        counts = ", ".join(f"coalesce(count_if(concern = '{label}'), 0) as c{i}"
                           for i, (label, _) in enumerate(lex))
    g = "greatest(" + ", ".join(f"c{i}" for i in range(len(lex))) + ")"
    pick = " ".join(f"when c{i} = {g} then '{label}'" for i, (label, _) in enumerate(lex))
    return f"""
with c as (select product_id, {counts} from ({TAGGED_JOINED_SQL}) group by product_id)
select product_id, case when {g} = 0 then null {pick} end as {'skin_type' if kind == 'skin' else 'concern'},
       {g}::bigint as {'skin_type_votes' if kind == 'skin' else 'concern_votes'}
from c
"""


VOTE_SKIN_TYPE_SQL = _vote_sql("skin")
VOTE_CONCERN_SQL = _vote_sql("concern")

PRODUCT_PROFILES_SQL = f"""
select a.product_id, a.title, a.price_raw, a.budget_tier, a.avg_rating, a.review_count,
       a.verified_count, a.pos_count, a.neg_count,
       trunc(a.verified_count / a.review_count * 100)::int as verified_pct,
       trunc(a.pos_count / a.review_count * 100)::int as pos_pct,
       round_even(a.pos_count / a.review_count * 100, 0)::int as pos_pct_rounded,
       s.skin_type, c.concern
from ({FILTER_MIN_REVIEWS_SQL}) a
join ({VOTE_SKIN_TYPE_SQL}) s using (product_id)
join ({VOTE_CONCERN_SQL}) c using (product_id)
"""

# -- pair table reports ----------------------------------------------------------------

PAIR_TYPE_COUNTS_SQL = """
with t as (select * from (values ('user_aware_recommendation', 0), ('reasoned_sentiment_summary', 1),
                                 ('specific_reasoned_qa', 2)) v(type, ord)),
n as (select count(*) as total from qa_pairs),
c as (select type, count(*) as cnt from qa_pairs group by type)
select t.type, coalesce(c.cnt, 0)::bigint as count,
       case when n.total > 0 then coalesce(c.cnt, 0) / n.total * 100 end as pct
from t left join c using (type), n
union all
select 'total', total::bigint, case when total > 0 then 100.0 end from n
"""

BUDGET_COUNTS_SQL = "select budget, count(*) as count from qa_pairs group by budget"

DISTINCT_PRODUCTS_SQL = """
select product_id, count(*) as pair_count from qa_pairs where product_id is not null
group by product_id
"""

PROFILE_PREVIEW_SQL = """
with s as (
  select 'type' as field, type as value from qa_pairs
  union all select 'skin_type', skin_type from qa_pairs
  union all select 'budget', budget from qa_pairs
), n as (select count(*) as total from qa_pairs)
select field, value, count(*)::bigint as count,
       case when field = 'budget' and n.total > 0 then count(*) / n.total end as share
from s, n where value is not null group by field, value, n.total
union all
select 'rows', null, total::bigint, null from n
"""

_CHAT = ("'<|begin_of_text|><|start_header_id|>system<|end_header_id|>' || chr(10) || '{system}' "
         "|| '<|eot_id|>' || chr(10) || '<|start_header_id|>user<|end_header_id|>' || chr(10) || "
         "{instruction} || '<|eot_id|>' || chr(10) || '<|start_header_id|>assistant<|end_header_id|>' "
         "|| chr(10)")

RENDER_CHAT_TEXT_SQL = f"""
select instruction, input, output, type, skin_type, problem, budget, product_id,
       {_CHAT.format(system=PAIR_SYSTEM_PROMPT, instruction='instruction')} || output || '<|eot_id|>'
       as text, split
from qa_pairs
"""

FORMAT_INFERENCE_PROMPTS_SQL = f"""
select question_id, {_CHAT.format(system=TRAINING_SYSTEM_PROMPT, instruction='question')} as prompt
from user_questions
"""

_FOLD = ("trim(regexp_replace(regexp_replace(regexp_replace({x}, "
         "'[^\\x00-\\x7F\\p{{Zs}}\\p{{Po}}\\p{{Pd}}]', '', 'g'), '[^\\x00-\\x7F]', ' ', 'g'), "
         "'[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+', ' ', 'g'))")

FOLD_TO_ASCII_SQL = f"select product_id, output, {_FOLD.format(x='output')} as output_ascii from qa_pairs"

def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{rev.WS_RE2}+|{rev.WS_RE2}+$', '', 'g')"

GATED_SQL = f"""
with g as (
  select split, {_strip("coalesce(instruction, 'None')")} as instruction,
         {_FOLD.format(x=_strip("coalesce(output, 'None')"))} as output,
         type, skin_type, problem, budget, product_id
  from qa_pairs
)
select * from g where length(instruction) >= 10 and length(output) >= 30
  and not contains(output, 'None skin') and not contains(output, 'Noneskin')
"""

FORMAT_TRAINING_TEXT_SQL = f"""
select split, product_id, type,
       {_CHAT.format(system=TRAINING_SYSTEM_PROMPT, instruction='instruction')} || output
       || '<|eot_id|>' as text
from ({GATED_SQL})
"""

SPLIT_SIZES_SQL = f"""
with a as (select split, count(*) as pairs from qa_pairs group by split),
g as (select split, count(*) as gated from ({GATED_SQL}) group by split),
j as (select a.split, a.pairs, coalesce(g.gated, 0) as gated from a left join g
      on a.split is not distinct from g.split)
select split, pairs::bigint as pairs,
       case when sum(pairs) over () > 0 then pairs / sum(pairs) over () * 100 end as pct,
       gated::bigint as gated,
       case when sum(gated) over () > 0 then gated / sum(gated) over () * 100 end as gated_pct
from j
"""

VALIDATE_DATASET_SQL = """
with r as (
  select
    count_if(split is null or split not in ('train', 'val', 'test')) as known_split,
    count_if(type is null or type not in ('user_aware_recommendation', 'reasoned_sentiment_summary',
                                          'specific_reasoned_qa')) as known_type,
    count_if(skin_type is not null and skin_type not in ('oily', 'dry', 'sensitive',
             'combination', 'acne', 'aging')) as known_skin_type,
    count_if(budget is null or budget not in ('low', 'mid', 'high', 'unknown')) as known_budget,
    count_if(instruction is null or instruction = '') as instruction_present,
    count_if(output is null or output = '') as output_present,
    count_if(contains(output, 'None skin') or contains(output, 'Noneskin')) as no_none_skin
  from qa_pairs
), p as (
  select count_if(n > 1) as product_one_split
  from (select product_id, count(distinct split) as n from qa_pairs group by product_id)
), g as (
  select count_if(n > 1) as one_per_type
  from (select product_id, type, count(*) as n from qa_pairs group by product_id, type)
)
select 'product_one_split' as "check", product_one_split::bigint as violations,
       product_one_split = 0 as passed from p
union all select 'known_split', known_split, known_split = 0 from r
union all select 'known_type', known_type, known_type = 0 from r
union all select 'known_skin_type', known_skin_type, known_skin_type = 0 from r
union all select 'known_budget', known_budget, known_budget = 0 from r
union all select 'instruction_present', instruction_present, instruction_present = 0 from r
union all select 'output_present', output_present, output_present = 0 from r
union all select 'no_none_skin', no_none_skin, no_none_skin = 0 from r
union all select 'one_per_type', one_per_type::bigint, one_per_type = 0 from g
"""

TOP_SKIN_TYPES_SQL = """
select row_number() over (order by count(*) desc, skin_type)::int as rank, skin_type,
       count(*) as count
from qa_pairs where skin_type is not null group by skin_type
order by rank limit 6
"""


# -- quotes, answer context, bands, variants -------------------------------------------

def _words(x: str) -> str:
    """Words of collapsed clean text (single spaces between words)."""
    return f"string_split({x}, ' ')"


RANK_QUOTES_SQL = f"""
with c as (
  select product_id,
         case when rating >= 4 then 'positive' when rating <= 2 then 'negative' end as polarity,
         helpful_vote, clean_text
  from ({JOIN_CATALOG_SQL}) where len({_words('clean_text')}) >= 10
), r as (
  select *, row_number() over (partition by product_id, polarity
                               order by helpful_vote desc, clean_text) as rank
  from c where polarity is not null
)
select product_id, polarity, rank::int as rank, helpful_vote, clean_text from r where rank <= 3
"""

SELECT_CLEAN_POSITIVES_SQL = f"""
with c as (
  select product_id, helpful_vote, {_contains_any('lower(clean_text)', COMPLAINT_PHRASES)} as blocked,
         clean_text
  from ({JOIN_CATALOG_SQL}) where rating >= 4 and len({_words('clean_text')}) >= 10
), k as (
  select *, bool_and(blocked) over (partition by product_id) as all_blocked from c
), r as (
  select *, row_number() over (partition by product_id order by helpful_vote desc, clean_text) as rank
  from k where blocked = all_blocked
)
select product_id, rank::int as rank, helpful_vote, blocked, clean_text from r where rank <= 3
"""


def _strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{rev.WS_RE2}+|{rev.WS_RE2}+$', '', 'g')"


PRODUCT_CONTEXT_SQL = f"""
with p as ({PRODUCT_PROFILES_SQL}),
pos as (select product_id, clean_text from ({SELECT_CLEAN_POSITIVES_SQL}) where rank = 1),
neg as (select product_id, clean_text from ({RANK_QUOTES_SQL})
        where polarity = 'negative' and rank = 1)
select p.product_id, substring({_strip_ws('p.title')}, 1, {DEFAULT.title_chars}) as short_title,
       printf('%.1f', case when p.avg_rating is null or p.avg_rating = 0 then {DEFAULT.default_rating}
                           else p.avg_rating end)::double as rating,
       case when p.price_raw is not null and {_strip_ws('p.price_raw')} not in ('', 'None', 'nan')
            then p.price_raw end as price_shown,
       coalesce(replace(p.skin_type, '_', ' ') || ' skin', 'all skin') as skin_label,
       coalesce(replace(p.concern, '_', ' '), 'general skincare') as problem,
       pos.clean_text as top_pos, neg.clean_text as top_neg
from p left join pos on p.product_id = pos.product_id left join neg on p.product_id = neg.product_id
where p.product_id is not null and p.product_id <> '' and p.title is not null and p.title <> ''
"""

CLASSIFY_SENTIMENT_SQL = f"""
select product_id, rating,
       case when rating >= 4.0 then 'positive' when rating >= 3.0 then 'mixed' else 'negative' end
       as band
from ({PRODUCT_CONTEXT_SQL})
"""


def _variant(salt: str, n: int) -> str:
    # the MD5 digest as an unsigned 128-bit big-endian number, modulo the variant count
    return f"((('0x' || md5(product_id || '{salt}'))::uhugeint) % {n})::int"


_T = DEFAULT.templates
PICK_TEMPLATES_SQL = f"""
select product_id, {_variant(DEFAULT.rec_salt, len(_T.rec_questions))} as rec_variant,
       {_variant(DEFAULT.sum_salt, len(_T.sum_questions))} as sum_variant,
       {_variant(DEFAULT.spec_salt, len(_T.spec_questions))} as spec_variant
from ({PRODUCT_CONTEXT_SQL})
"""


def _cut(n: int) -> str:
    w = _words("clean_text")
    return (f"case when clean_text is null then '' else array_to_string({w}[1:{n}], ' ') || "
            f"case when len({w}) > {n} then '...' else '' end end")


TRUNCATE_QUOTES_SQL = f"""
select product_id, clean_text, {_cut(30)} as q30, {_cut(35)} as q35, {_cut(40)} as q40
from ({rev.CLEAN_REVIEWS_SQL})
"""

# pairs per product: a recommendation and a specific answer always, a summary with a quote
PAIR_COUNT_SQL = f"""
select sum(case when top_pos is not null or top_neg is not null then 3 else 2 end)::bigint
       as pairs
from ({PRODUCT_CONTEXT_SQL})
"""

# -- histograms and the funnel ----------------------------------------------------------

def histogram_sql(source: str, value: str, bins: int, extra: str = "") -> str:
    """Equal-width bins from min to max (widened by 0.5 when equal), last bin closed; one
    row per bin, empty bins included; no rows without values. `extra` is a select list
    of aggregates over the source rows, repeated on every bin."""
    # the extra aggregates make one row, joined to every bin
    extra_cte = f",\nx as (select 1 as dummy {extra} from ({source}))" if extra else ""
    extra_cols, extra_from = (", x.* exclude (dummy)", ", x") if extra else ("", "")
    return f"""
with v as (select ({value})::double as v from ({source}) where ({value}) is not null),
s as (select min(v) as lo0, max(v) as hi0, count(*) as n from v),
r as (select case when lo0 = hi0 then lo0 - 0.5 else lo0 end as lo,
             case when lo0 = hi0 then hi0 + 0.5 else hi0 end as hi from s where n > 0),
e as (select i, case when i < {bins} then lo + i * ((hi - lo) / {bins}) else hi end as edge
      from r, range(0, {bins} + 1) t(i)),
inner_edges as (select list(edge order by i) as es from e where i between 1 and {bins - 1}),
b as (select len(list_filter(es, lambda x: x <= v)) as bin from v, inner_edges),
c as (select bin, count(*) as cnt from b group by bin){extra_cte}
select e0.i::int as bin, e0.edge as lo, e1.edge as hi, coalesce(c.cnt, 0)::bigint as count
       {extra_cols}
from e e0 join e e1 on e1.i = e0.i + 1 left join c on c.bin = e0.i{extra_from}
"""


RATING_HISTOGRAM_SQL = histogram_sql(PRODUCT_PROFILES_SQL, "avg_rating", 40,
                                     ", avg(avg_rating)::double as mean_rating")
REVIEW_COUNT_HISTOGRAM_SQL = histogram_sql(PRODUCT_PROFILES_SQL, "least(review_count, 100)", 40)
VERIFIED_HISTOGRAM_SQL = histogram_sql(PRODUCT_PROFILES_SQL, "verified_pct", 30)
OUTPUT_LENGTH_HISTOGRAM_SQL = histogram_sql(
    "select * from qa_pairs where output is not null", "least(len(string_split(output, ' ')), 300)",
    40, ", median(len(string_split(output, ' ')))::double as median_words")

STAGE_FUNNEL_SQL = f"""
with c as (
  select (select count(*) from reviews) as c1,
         (select count(*) from ({rev.DROP_UNUSABLE_REVIEWS_SQL})) as c2,
         (select count(*) from ({rev.FILTER_MIN_WORDS_SQL})) as c3,
         (select count(*) from ({rev.CLEAN_REVIEWS_SQL})) as c4,
         (select count(*) from product_meta) as c5,
         (select count(*) from ({cat.CLEAN_CATALOG_SQL})) as c6,
         (select count(*) from ({JOIN_CATALOG_SQL})) as c7,
         (select count(distinct product_id) from ({JOIN_CATALOG_SQL})) as c8,
         (select count(*) from ({FILTER_MIN_REVIEWS_SQL})) as c9,
         (select coalesce(pairs, 0) from ({PAIR_COUNT_SQL})) as c10
)
select 1 as step, 'reviews_loaded' as stage, c1::bigint as rows, null::bigint as removed from c
union all select 2, 'reviews_with_text_and_id', c2, c1 - c2 from c
union all select 3, 'reviews_min_words', c3, null from c
union all select 4, 'reviews_deduplicated', c4, c3 - c4 from c
union all select 5, 'catalog_loaded', c5, null from c
union all select 6, 'catalog_clean', c6, null from c
union all select 7, 'joined_reviews', c7, null from c
union all select 8, 'joined_products', c8, null from c
union all select 9, 'profiles', c9, null from c
union all select 10, 'pairs', c10, null from c
"""


def oracle_queries() -> dict[str, str]:
    """Name of a job in `plans.tables` -> DuckDB SQL that computes the same table."""
    return {
        "select_catalog": cat.SELECT_CATALOG_SQL,
        "parse_prices": cat.PARSE_PRICES_SQL,
        "assign_budget_tier": cat.ASSIGN_BUDGET_TIER_SQL,
        "filter_domain": cat.FILTER_DOMAIN_SQL,
        "dedup_catalog": cat.DEDUP_CATALOG_SQL,
        "clean_catalog": cat.CLEAN_CATALOG_SQL,
        "placeholder_catalog": PLACEHOLDER_CATALOG_SQL,
        "resolve_product_id": rev.RESOLVE_PRODUCT_ID_SQL,
        "clean_review_text": rev.CLEAN_REVIEW_TEXT_SQL,
        "drop_unusable_reviews": rev.DROP_UNUSABLE_REVIEWS_SQL,
        "filter_min_words": rev.FILTER_MIN_WORDS_SQL,
        "dedup_reviews": rev.DEDUP_REVIEWS_SQL,
        "fill_review_defaults": rev.FILL_REVIEW_DEFAULTS_SQL,
        "clean_reviews": rev.CLEAN_REVIEWS_SQL,
        "tag_skin_types": TAG_SKIN_TYPES_SQL,
        "tag_concern": TAG_CONCERN_SQL,
        "join_catalog": JOIN_CATALOG_SQL,
        "aggregate_products": AGGREGATE_PRODUCTS_SQL,
        "filter_min_reviews": FILTER_MIN_REVIEWS_SQL,
        "product_percentages": PRODUCT_PERCENTAGES_SQL,
        "vote_skin_type": VOTE_SKIN_TYPE_SQL,
        "vote_concern": VOTE_CONCERN_SQL,
        "product_profiles": PRODUCT_PROFILES_SQL,
        "pair_type_counts": PAIR_TYPE_COUNTS_SQL,
        "budget_counts": BUDGET_COUNTS_SQL,
        "distinct_products": DISTINCT_PRODUCTS_SQL,
        "profile_preview": PROFILE_PREVIEW_SQL,
        "render_chat_text": RENDER_CHAT_TEXT_SQL,
        "format_inference_prompts": FORMAT_INFERENCE_PROMPTS_SQL,
        "fold_to_ascii": FOLD_TO_ASCII_SQL,
        "filter_training_pairs": f"select split, instruction, output, type, skin_type, problem, "
                                 f"budget, product_id from ({GATED_SQL})",
        "format_training_text": FORMAT_TRAINING_TEXT_SQL,
        "split_sizes": SPLIT_SIZES_SQL,
        "validate_dataset": VALIDATE_DATASET_SQL,
        "top_skin_types": TOP_SKIN_TYPES_SQL,
        "rank_quotes": RANK_QUOTES_SQL,
        "select_clean_positives": SELECT_CLEAN_POSITIVES_SQL,
        "product_context": PRODUCT_CONTEXT_SQL,
        "classify_sentiment": CLASSIFY_SENTIMENT_SQL,
        "pick_templates": PICK_TEMPLATES_SQL,
        "truncate_quotes": TRUNCATE_QUOTES_SQL,
        "rating_histogram": RATING_HISTOGRAM_SQL,
        "review_count_histogram": REVIEW_COUNT_HISTOGRAM_SQL,
        "verified_histogram": VERIFIED_HISTOGRAM_SQL,
        "output_length_histogram": OUTPUT_LENGTH_HISTOGRAM_SQL,
        "stage_funnel": STAGE_FUNNEL_SQL,
        "find_alternatives": insights.FIND_ALTERNATIVES_SQL,
        "rate_by_skin_type": RATE_BY_SKIN_TYPE_SQL,
        "restore_product_ids": repair.RESTORED_ID_REPORT_SQL,
    }
