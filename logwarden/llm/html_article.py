"""Extract the article from a page's blocks after its host's boilerplate has been identified."""

from collections import Counter

from logwarden.llm.html_blocks import Block

# When scoring containers, upweight text alongside the headline and downweight recurring text, so
# that a short article can outscore its comments and notices.
_TITLED_WEIGHT = 4
_RECURRING_WEIGHT = 1 / 8

# Maximum distance, in blocks, from a headline to the start of its body.
_MAX_HEADLINE_DISTANCE = 2


def extract_article_text(
    blocks: list[Block], cleaned_texts: list[str], page_counts: list[int]
) -> str:
    """Return a page's article text, from the headline to the end of the body.

    ``cleaned_texts`` holds each block's text with boilerplate and site template text removed.
    ``page_counts`` holds the number of pages on which most of each block appears. A block is
    recurring if it appears on more pages than the article does.
    """
    full_texts = ["" if block.furniture else block.text for block in blocks]
    declared = [i for i, block in enumerate(blocks) if block.declared and full_texts[i]]
    if cleaned_texts != full_texts:
        body = declared or _find_densest_container(blocks, list(map(len, full_texts)))
        headline_range = range(max(body[0] - _MAX_HEADLINE_DISTANCE, 0), body[0] + 1)
        has_shared_headline = any(
            blocks[i].headline and full_texts[i] and not cleaned_texts[i]
            for i in headline_range
        )
        # A body that was stripped along with its headline is a near-duplicate, not template text.
        if 4 * _total_text_length(cleaned_texts, body) < _total_text_length(
            full_texts, body
        ) and (declared or has_shared_headline):
            return " ".join(
                full_texts[i]
                for i in _prepend_lead(blocks, full_texts, body, bool(declared))
            )
    article_page_count = _count_article_pages(blocks, cleaned_texts, page_counts)
    recurring_flags = [count > article_page_count for count in page_counts]
    weights = [
        len(text) * (_RECURRING_WEIGHT if is_recurring else 1)
        for text, is_recurring in zip(cleaned_texts, recurring_flags)
    ]
    body = _prepend_lead(
        blocks,
        cleaned_texts,
        declared or _find_densest_container(blocks, weights),
        bool(declared),
    )
    non_recurring = [i for i in body if not recurring_flags[i]]
    if sum(weights[i] for i in body) < 2 * _total_text_length(
        cleaned_texts, non_recurring
    ):
        layouts = {blocks[i].layout for i in non_recurring}
        body = [i for i in body if blocks[i].layout in layouts or blocks[i].headline]
    return " ".join(cleaned_texts[i] for i in body)


def _count_article_pages(
    blocks: list[Block], cleaned_texts: list[str], page_counts: list[int]
) -> int:
    """Estimate how many pages contain the article, based on its headline and longest paragraph.

    If there is no headline, fall back to the lowest page count of any non-empty block.
    """
    non_empty = [i for i, text in enumerate(cleaned_texts) if text]
    headline_idx = min(
        (i for i in non_empty if blocks[i].headline),
        key=page_counts.__getitem__,
        default=None,
    )
    if headline_idx is None:
        return min((page_counts[i] for i in non_empty), default=1)
    following = [i for i in non_empty if i > headline_idx]
    same_layout = [
        i for i in following if blocks[i].layout == blocks[headline_idx].layout
    ]
    longest_idx = max(
        same_layout or following[:_MAX_HEADLINE_DISTANCE] or non_empty,
        key=lambda i: len(cleaned_texts[i]),
    )
    return min(page_counts[headline_idx], page_counts[longest_idx])


def _total_text_length(texts: list[str], indices: list[int]) -> int:
    return sum(len(texts[i]) for i in indices)


def _prepend_lead(
    blocks: list[Block], texts: list[str], body: list[int], is_declared: bool
) -> list[int]:
    """Prepend the nearest preceding headline to a body that has none, and drop empty blocks.

    The blocks in between are included too, unless the markup declares the body as the article.
    """
    if body and not any(blocks[i].headline and texts[i] for i in body):
        headlines = [i for i in range(body[0]) if blocks[i].headline and texts[i]]
        lead = (
            headlines[-1:]
            if is_declared or not headlines
            else range(headlines[-1], body[0])
        )
        body = [*lead, *body]
    return [i for i in body if texts[i]]


def _find_densest_container(blocks: list[Block], weights: list[float]) -> list[int]:
    """Return the block indices of the container whose direct blocks have the highest total weight.

    The range is extended to span other containers with the same layout.
    """
    scores, headline_containers = Counter(), set()
    for block, weight in zip(blocks, weights):
        container = block.layout, block.first, block.end
        if weight:
            scores[container] += 0 if block.headline else weight
        if weight and block.headline:
            headline_containers.add(container)
    if not scores:
        return []
    for container in headline_containers:
        scores[container] *= _TITLED_WEIGHT
    (layout, first, end), _ = scores.most_common(1)[0]
    same_layout = [
        i for i, block in enumerate(blocks) if block.layout == layout and weights[i]
    ]
    return [
        i
        for i in range(min(first, same_layout[0]), max(end, same_layout[-1] + 1))
        if weights[i]
    ]
