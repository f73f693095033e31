"""SQL expressions that extract regex matches, with offsets and context, within each document's row.

Runtime is near-linear in text length and match count, so long texts need no chunking. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

CONTEXT_LENGTH = 40

_SCAN_BLOCK_SIZE = 128


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that generates candidates from the leftmost non-overlapping matches of a Java regex.

    The span is the capture group `group`, which must end where the match ends. `clue` is a cheap prefilter regex that
    lets most texts skip the full search, and must match every text that `pattern` matches. Escape single quotes in
    either regex as `\\x27`.
    """

    kind: str
    pattern: str
    clue: str
    group: int = 0


def bind_sql_values(body: str, **bindings: str) -> str:
    """Bind each SQL expression to a name in `body`, so Spark evaluates it once rather than at every reference."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(values: str, op_template: str) -> str:
    """Build SQL for an exclusive prefix scan of an integer array, with an initial value of 0.

    `op_template` is a binary operation with two `{}` placeholders. The scan runs in blocks because every append
    copies the array.
    """

    def aggregate_sql(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0, (so_far, one) -> {op_template.format('so_far', 'one')})"

    append_fn = f"(folds, one) -> array_append(folds, {op_template.format('element_at(folds, -1)', 'one')})"
    block_scan = f"slice(aggregate(block, array({aggregate_sql('slice(totals, 1, nth)')}), {append_fn}), 1, size(block))"
    slice_fn = (
        f"nth -> slice(numbers, nth * {_SCAN_BLOCK_SIZE} + 1, {_SCAN_BLOCK_SIZE})"
    )
    return bind_sql_values(
        f"flatten(transform(blocks, (block, nth) -> {block_scan}))",
        blocks=bind_sql_values(
            f"transform(sequence(0, int(size(numbers) / {_SCAN_BLOCK_SIZE})), {slice_fn})",
            numbers=values,
        ),
        totals=f"transform(blocks, block -> {aggregate_sql('block')})",
    )


def build_candidates_sql(generators: Sequence[CandidateGenerator]) -> str:
    """Build SQL for an array of `(kind, start, end, value, before, after)` structs, one per match in `text`.

    Matches are ordered by generator, then start. Offsets are zero-based, in code points, with exclusive ends.
    The `before` and `after` context is truncated at the same generator's adjacent matches.
    """
    prefilters = list(dict.fromkeys(generator.clue for generator in generators))
    searches = ", ".join(
        f"""IF(clues[{prefilters.index(generator.clue)}] AND text RLIKE r'{generator.pattern}', named_struct(
            'kind', '{generator.kind}',
            'wholes', regexp_extract_all(text, r'{generator.pattern}', 0),
            'spans', regexp_extract_all(text, r'{generator.pattern}', {generator.group}),
            'gaps', split(text, r'{generator.pattern}', -1)), NULL)"""
        for generator in generators
    )
    segment_length = "length(found.gaps[i]) + length(found.wholes[i])"
    match_prefix = (
        "left(found.wholes[i], length(found.wholes[i]) - length(found.spans[i]))"
    )
    segment_offsets = prefix_scan_sql(
        f"transform(found.wholes, (whole, i) -> {segment_length})", "{} + {}"
    )
    matches = f"""transform({segment_offsets}, (passed, i) -> named_struct(
        'kind', found.kind,
        'start', passed + {segment_length} - length(found.spans[i]),
        'end', passed + {segment_length},
        'value', found.spans[i],
        'before', right(concat(found.gaps[i], {match_prefix}), {CONTEXT_LENGTH}),
        'after', left(found.gaps[i + 1], {CONTEXT_LENGTH})))"""
    search_results = bind_sql_values(
        f"array({searches})",
        clues=sql_array(f"text RLIKE r'{regex}'" for regex in prefilters),
    )
    return f"flatten(transform(filter({search_results}, found -> found IS NOT NULL), found -> {matches}))"


def sql_array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def contains_any_word(text: str, words: str) -> str:
    """Build a SQL predicate for a case-insensitive, whole-word match of any of the space-separated `words`."""
    return (
        f"{text} RLIKE r'(?iu)(?<!\\p{{L}})(?:{'|'.join(words.split())})(?!\\p{{L}})'"
    )


def mask_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each `(kind, start, end)` span in the text with a `[KIND]` placeholder.

    Overlapping spans are merged and use the first span's placeholder. The text is encoded as fixed-width UTF-32 so
    that it can be sliced by byte offset without rescanning from the start.
    """
    # Decoding strips a leading byte-order mark (BOM), so prepend one to each segment to preserve any in the text.
    segment = "decode(X'0000FEFF' || substring(wide, 4 * reached[i] + 1, 4 * (span.start - reached[i])), 'UTF-32')"
    placeholder = "concat('[', upper(span.kind), ']') AS mark"
    sorted_spans = f"sort_array(transform({spans}, span -> struct(span.start, -span.end AS minus_end, {placeholder})))"
    masked_text = bind_sql_values(
        f"concat_ws('', transform(bounds, (span, i) -> IF(span.start < reached[i], '', concat({segment}, span.mark))))",
        wide=f"encode({text}, 'UTF-32')",
        bounds=f"array_append({sorted_spans}, struct(length({text}) AS start, 0 AS minus_end, '' AS mark))",
        reached=prefix_scan_sql(
            "transform(bounds, span -> -span.minus_end)", "greatest({}, {})"
        ),
    )
    return f"IF(size({spans}) > 0, {masked_text}, {text})"
