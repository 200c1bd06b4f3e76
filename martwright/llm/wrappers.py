"""Wrapper induction: learn a site's template from its pages and use it to extract their article text.

Each page is aligned with a growing template tree by simple tree matching (Yang, 1991), and its unmatched
elements are inserted (Zhai and Liu, WWW 2005). Nodes whose text is constant across pages are template text.
Nodes whose text varies are data slots, and the subtree with the most varying prose is the article.
Elements marked up as menus, ads or comments are always boilerplate, however much they vary. This rule also
covers hosts with a single page.

Sites too large to align at once are aligned in batches. Texts are then counted site-wide by element *path*,
which can be computed without alignment, and each node aggregates the counts of the paths aligned to it.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import dropwhile, groupby, takewhile
from typing import NamedTuple

import xxhash

from martwright.llm.html_tree import TextBlock, Element, Page, parse

# Tags, and keywords in ids, classes and roles, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_WORDS_RE = re.compile(
    r"""(?<![a-z])(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?
    |dialog|footer|header|hidden|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo
    |related|repl(?:y|ies)|share|sidebar|social|sponsor[a-z]*|subscribe|widget)(?![a-z])""",
    re.VERBOSE,
)
# Tags that contain or group article prose, as opposed to layout tags.
PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
# Tags treated as part of the surrounding prose, although some sites use them for layout.
FIGURE_AND_TABLE_TAGS = frozenset(
    "caption details figcaption figure summary table td th tr".split()
)
# Minimum number of consecutive layout elements containing only varying text to treat them as paragraphs.
MIN_PARAGRAPH_RUN = 3
# Fraction of a node's pages, characters or text that counts as a majority.
MAJORITY_THRESHOLD = 0.75
# Weight of constant text when selecting the article. Breaks the tie when pages are versions of the same text.
CONSTANT_TEXT_WEIGHT = 0.02
# Score multiplier for text that follows the title.
AFTER_TITLE_WEIGHT = 4
# Minimum length for a block between the title and body to count as a lead rather than a byline or date.
LEAD_CHARS = 80
# Maximum number of siblings of the same kind that are distinguished by position.
DISTINCT_SIBLINGS = 4


@dataclass(slots=True, eq=False)
class Node:
    """A node in the template or in a page's collapsed tree, with the elements it represents.

    `texts` counts the pages on which each text occurs at this node, and `prose` scores its varying text. Children
    with a label in `paragraph_labels` are paragraphs regardless of tag. A text's frequency is relative to the node's
    `pages`, unless `pages_at_path` gives the number of pages with any text at that text's path.
    """

    label: tuple[str, str]
    children: list["Node"]
    elements: list[Element]
    texts: Counter = field(default_factory=Counter)
    paragraph_labels: set[tuple[str, str]] = field(default_factory=set)
    pages_at_path: dict[str, int] = field(default_factory=dict)
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    recurring_chars: int = 0
    prose: float = 0

    def is_constant(self, text: str, min_pages: int = 2) -> bool:
        return self.texts[text] >= max(
            min_pages, MAJORITY_THRESHOLD * self.pages_at_path.get(text, self.pages)
        )


class SiteCounts(NamedTuple):
    """Results of `fingerprint_page` aggregated over all distinct pages of a site.

    `paths` maps each path to its counts of pages, characters, link characters and characters in recurring texts.
    `texts` maps each (path, text hash) pair that occurs on multiple pages to its page count.
    """

    site: str
    paths: Mapping[int, Sequence[int]]
    texts: Mapping[tuple[int, int], int]


def fingerprint_page(
    site: str, markup: str | None
) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Return a page hash for deduplication, and the (path, hash, characters, link characters) of each text."""
    page = _remove_boilerplate(parse(markup))
    path_hashes = _hash_element_paths(site, page)
    unique_blocks = {
        (path_hashes[element], text): link_chars
        for element, text, link_chars in page.blocks
    }
    text_stats = [
        (path, _hash(text), len(text), link_chars)
        for (path, text), link_chars in unique_blocks.items()
    ]
    return _hash("\n".join([site, *(block.text for block in page.blocks)])), text_stats


def extract_articles(
    html_pages: Sequence[str | None], counts: SiteCounts | None = None
) -> list[str]:
    """Extract the main text of each page of one site, with blocks joined by newlines.

    Site-wide `counts` are required when the pages are only a subset of the site.
    """
    pages = [_remove_boilerplate(parse(markup)) for markup in html_pages]
    path_hashes = (
        {
            element: path
            for page in pages
            for element, path in _hash_element_paths(counts.site, page).items()
        }
        if counts
        else {}
    )
    _strip_numeric_ids(pages)
    node_map = _induce_template(pages)
    # Deduplicate pages so that copies do not make their text look constant.
    unique_pages = list(
        {tuple(block.text for block in page.blocks): page for page in pages}.values()
    )
    if counts:
        _apply_site_counts(pages, node_map, path_hashes, counts)
    else:
        _count_texts(unique_pages, node_map)
    _find_paragraph_labels(unique_pages, node_map)
    scores_by_page = [_score_containers_by_text(page, node_map) for page in pages]
    for scores in scores_by_page:
        # For repeated records, such as comments, count only the highest score.
        max_scores = {
            node_map[container]: score
            for container, score in sorted(scores.items(), key=lambda x: x[1])
        }
        for node, score in max_scores.items():
            node.prose += score / sum(scores.values())
    return [
        "\n".join(_extract_article_text(page, scores, node_map))
        for page, scores in zip(pages, scores_by_page)
    ]


def match_trees(left: Node, right: Node) -> tuple[int, list[tuple[int, int, list]]]:
    """Run simple tree matching to find the maximum number of node pairs that preserve ancestry and order.

    Also returns the matched children as (left index, right index, child pairs). The standard dynamic
    programming table is stored sparsely as a step function, and only cells with equal labels are visited.
    """
    indices_by_label = defaultdict(list)
    for left_idx, child in enumerate(left.children):
        indices_by_label[child.label].append(left_idx)
    ends, totals, chains = [-1], [0], [None]
    for right_idx, right_child in enumerate(right.children):
        for left_idx in reversed(indices_by_label.get(right_child.label, ())):
            size, child_pairs = (
                match_trees(left.children[left_idx], right_child)
                if right_child.children
                else (1, [])
            )
            step = bisect_left(ends, left_idx)
            total = totals[step - 1] + size
            if total > totals[bisect_right(ends, left_idx) - 1]:
                dominated = slice(step, bisect_right(totals, total))
                chain = (chains[step - 1], (left_idx, right_idx, child_pairs))
                ends[dominated], totals[dominated], chains[dominated] = (
                    [left_idx],
                    [total],
                    [chain],
                )
    pairs, chain = [], chains[-1]
    while chain:
        chain, pair = chain
        pairs.append(pair)
    return 1 + totals[-1], pairs[::-1]


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _remove_boilerplate(page: Page) -> Page:
    """Return the page without the text blocks that its markup identifies as boilerplate."""
    chars = Counter()
    for block in page.blocks:
        chars[block.element] += len(block.text) - block.link_chars
    for element in page.elements[:0:-1]:
        chars[element.parent] += chars[element]
    # Article wrappers, such as a page-wide form or a "with-sidebar" container, are not boilerplate.
    article_wrappers = {
        ancestor
        for element in page.elements
        if element.tag in ("main", "h1")
        for ancestor in _iter_self_and_ancestors(element)
        if element.tag == "main"
        or (ancestor.tag != "header" and 2 * chars[ancestor] > chars[page.elements[0]])
    }
    boilerplate, article_elements = set(), set()
    for element in page.elements:
        if element.tag == "article" or element.parent in article_elements:
            article_elements.add(element)
        is_flagged = element.tag in BOILERPLATE_TAGS or (
            element.names and BOILERPLATE_WORDS_RE.search(element.names)
        )
        has_title = (
            is_flagged
            and element in article_elements
            and any(child.tag == "h1" for child in element.children)
        )
        if element.parent in boilerplate or (
            is_flagged and not has_title and element not in article_wrappers
        ):
            boilerplate.add(element)
    return Page(
        page.elements,
        [block for block in page.blocks if block.element not in boilerplate],
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _hash_element_paths(site: str, page: Page) -> dict[Element, int]:
    """Hash the site and each element's path from the root: tags, names without digits and sibling positions."""
    path_hashes = {page.elements[0]: _hash(site)}
    for parent in page.elements:
        positions = defaultdict(dict)
        for child in parent.children:
            label = f"{child.tag} {child.names and re.sub(r'[0-9]+', '', child.names)}"
            sibling_key = (
                child.names if child.names or child.tag in PROSE_TAGS else child
            )
            position = positions[label].setdefault(
                sibling_key, min(len(positions[label]), DISTINCT_SIBLINGS)
            )
            path_hashes[child] = _hash(f"{path_hashes[parent]} {position} {label}")
    return path_hashes


def _strip_numeric_ids(pages: Sequence[Page]) -> None:
    """Strip digits from page-specific names such as post-17, which would otherwise never align."""
    page_counts = Counter(
        names
        for page in pages
        for names in {element.names for element in page.elements}
    )
    for element in (
        element for page in pages for element in page.elements if element.names
    ):
        id_pattern = (
            r"\d+"
            if page_counts[element.names] == 1 < len(pages)
            else r"\d{3,}|(?<=[-_])\d+"
        )
        element.names = re.sub(id_pattern, "", element.names)


def _build_collapsed_tree(page: Page) -> Node:
    """Build the page's tree with repeated siblings collapsed into one node, so that lists of any length align."""
    shape_ids, shape_id_by_element = {}, {}
    for element in reversed(page.elements):
        shape = (
            element.tag,
            element.names,
            frozenset(shape_id_by_element[child] for child in element.children),
        )
        shape_id_by_element[element] = shape_ids.setdefault(shape, len(shape_ids))

    def collapse(elements: list[Element]) -> Node:
        siblings = defaultdict(list)
        for element in elements:
            shape_counts = Counter()
            for child in element.children:
                shape_id = shape_id_by_element[child]
                # Unnamed layout elements differ only by position, so keep the first few separate.
                shape_counts[shape_id] += (
                    child.tag not in PROSE_TAGS
                    and shape_counts[shape_id] < DISTINCT_SIBLINGS
                )
                siblings[shape_id, shape_counts[shape_id]].append(child)
        return Node(
            (elements[0].tag, elements[0].names),
            [collapse(group) for group in siblings.values()],
            elements,
        )

    return collapse(page.elements[:1])


def _induce_template(pages: Sequence[Page]) -> dict[Element, Node]:
    """Align all pages and map each element to its template node."""

    def merge_into(target: Node, source: Node, pairs: list) -> None:
        target.elements += source.elements
        children, target_start, source_start = [], 0, 0
        for target_idx, source_idx, child_pairs in pairs:
            merge_into(
                target.children[target_idx], source.children[source_idx], child_pairs
            )
            children += [
                *target.children[target_start:target_idx],
                *source.children[source_start:source_idx],
                target.children[target_idx],
            ]
            target_start = target_idx + 1
            source_start = source_idx + 1
        target.children = [
            *children,
            *target.children[target_start:],
            *source.children[source_start:],
        ]

    template = Node(("", ""), [], [])
    for page_tree in map(_build_collapsed_tree, pages):
        merge_into(template, page_tree, match_trees(template, page_tree)[1])
    nodes = [template]
    for node in nodes:
        nodes += _merge_repeated_siblings(node.children)
    return {element: node for node in nodes for element in node.elements}


def _merge_repeated_siblings(siblings: list[Node]) -> list[Node]:
    """Merge named or prose siblings that share a label, since their positions can vary between pages."""
    merged = {}
    for node in siblings:
        tag, names = node.label
        first = merged.setdefault(
            node.label if names or tag in PROSE_TAGS else node, node
        )
        if first is not node:
            first.elements += node.elements
            first.children += node.children
    return list(merged.values())


def _count_texts(pages: Sequence[Page], node_map: dict[Element, Node]) -> None:
    for page in pages:
        unique_blocks = {
            (node_map[block.element], block.text): block.link_chars
            for block in page.blocks
        }
        for (node, text), link_chars in unique_blocks.items():
            node.texts[text] += 1
            node.chars += len(text)
            node.link_chars += link_chars
        for node in {node for node, _ in unique_blocks}:
            node.pages += 1
    for node in set(node_map.values()):
        node.recurring_chars = sum(
            len(text) * count for text, count in node.texts.items() if count > 1
        )


def _apply_site_counts(
    pages: Sequence[Page],
    node_map: dict[Element, Node],
    path_hashes: dict[Element, int],
    counts: SiteCounts,
) -> None:
    """Populate node statistics like `_count_texts`, but from site-wide counts.

    Optional siblings can give a single node several paths.
    """
    texts_by_node = defaultdict(set)
    for element, text, _ in (block for page in pages for block in page.blocks):
        texts_by_node[node_map[element]].add((path_hashes[element], text))
    for node, texts in texts_by_node.items():
        totals = (counts.paths[path] for path in {path for path, _ in texts})
        node.pages, node.chars, node.link_chars, node.recurring_chars = map(
            sum, zip(*totals)
        )
        for path, text in texts:
            node.texts[text] += counts.texts.get((path, _hash(text)), 1)
            node.pages_at_path[text] = max(
                node.pages_at_path.get(text, 0), counts.paths[path][0]
            )


def _find_paragraph_labels(
    pages: Sequence[Page], node_map: dict[Element, Node]
) -> None:
    for page in pages:
        varying = {
            element
            for element, text, _ in page.blocks
            if not node_map[element].is_constant(text)
        }
        for parent in page.elements:
            labels = (
                child in varying and not child.children and (child.tag, child.names)
                for child in parent.children
            )
            run_labels = (
                label
                for label, run in groupby(labels)
                if label and len(list(run)) >= MIN_PARAGRAPH_RUN
            )
            node_map[parent].paragraph_labels.update(run_labels)


def _is_paragraph(element: Element, node_map: dict[Element, Node]) -> bool:
    if element.tag in PROSE_TAGS:
        return True
    is_leaf = element.parent is not None and not element.children
    return (
        is_leaf
        and (element.tag, element.names) in node_map[element.parent].paragraph_labels
    )


def _find_title(page: Page, node_map: dict[Element, Node]) -> Element | None:
    titles = (block for block in page.blocks if block.element.tag == "h1")
    return next(
        (
            element
            for element, text, _ in titles
            if not node_map[element].is_constant(text)
        ),
        None,
    )


def _score_containers_by_text(
    page: Page, node_map: dict[Element, Node]
) -> dict[Element, float]:
    """Score each layout element by the amount of varying non-link text in it and its paragraphs."""
    scores = defaultdict(float)
    title = _find_title(page, node_map)
    containers_after_title = []
    is_past_title = False
    for element, text, link_chars in page.blocks:
        varying_chars = (
            0
            if element is title or node_map[element].is_constant(text)
            else len(text) - link_chars
        )
        container = next(
            ancestor
            for ancestor in _iter_self_and_ancestors(element)
            if not _is_paragraph(ancestor, node_map)
        )
        scores[container] += varying_chars + CONSTANT_TEXT_WEIGHT * len(text)
        if is_past_title and varying_chars:
            containers_after_title.append(container)
        is_past_title |= element is title
    # A single block in its own container may be a byline or lead, so keep going until the body is reached.
    for container, block_count in Counter(containers_after_title).items():
        scores[container] *= AFTER_TITLE_WEIGHT
        if block_count > 1 or container is title.parent:
            break
    return scores


def _extract_article_text(
    page: Page, scores: dict[Element, float], node_map: dict[Element, Node]
) -> list[str]:
    if not scores:
        return []
    title = _find_title(page, node_map)
    bodies = _find_body_containers(scores, title, node_map)
    article = next(
        (
            ancestor
            for start in (title, *bodies)
            for ancestor in _iter_self_and_ancestors(start)
            if ancestor.tag == "article"
        ),
        None,
    )
    content_elements = {article, title, *bodies} - {None}
    for element in page.elements:
        if element.parent in content_elements:
            content_elements.add(element)
    after_title = dropwhile(lambda block: block.element is not title, page.blocks)
    before_body = takewhile(
        lambda block: block.element is title or block.element not in content_elements,
        after_title,
    )
    content_elements |= {
        block.element for block in before_body if len(block.text) >= LEAD_CHARS
    }
    blocks = [block for block in page.blocks if block.element in content_elements]

    paragraphs = {
        node_map[block.element] for block in blocks if block.element.tag in PROSE_TAGS
    }
    # If most paragraph text recurs, the pages are versions of one article and their shared text is not template text.
    if 2 * sum(node.recurring_chars for node in paragraphs) <= sum(
        node.chars for node in paragraphs
    ):
        blocks = [
            block
            for block in blocks
            if not _is_template_block(block, node_map[block.element])
        ]
    return [
        block.text
        for block in _drop_boilerplate_containers(
            blocks, {article, title, *bodies}, node_map
        )
    ]


def _find_body_containers(
    scores: dict[Element, float], title: Element | None, node_map: dict[Element, Node]
) -> list[Element]:
    """Return the page's container with the highest site-wide score, along with matching sibling sections.

    Containers inside the title's <article> element, if there is one, take priority.
    """
    article = next(
        (
            ancestor
            for ancestor in _iter_self_and_ancestors(title)
            if ancestor.tag == "article"
        ),
        None,
    )
    body = max(
        scores,
        key=lambda container: (
            article in _iter_self_and_ancestors(container),
            node_map[container].prose,
            scores[container],
        ),
    )
    if not body.parent or not (body.names or body.tag == "section"):
        return [body]
    return [
        sibling
        for sibling in body.parent.children
        if (sibling.tag, sibling.names) == (body.tag, body.names)
    ]


def _drop_boilerplate_containers(
    blocks: list[TextBlock], bodies: set[Element | None], node_map: dict[Element, Node]
) -> list[TextBlock]:
    """Drop named plain-text containers between paragraphs, such as ads, and all containers after the last paragraph."""

    def is_body_content(element: Element) -> bool:
        while element not in bodies and (
            element.tag in FIGURE_AND_TABLE_TAGS or _is_paragraph(element, node_map)
        ):
            element = element.parent
        is_unnamed_body_leaf = (
            not element.names and not element.children and element.parent in bodies
        )
        return element in bodies or is_unnamed_body_leaf

    content_mask = [is_body_content(block.element) for block in blocks]
    content_indices = [
        idx
        for idx, block in enumerate(blocks)
        if content_mask[idx] and block.element.tag != "h1"
    ]
    if not content_indices:
        return blocks
    return [
        block
        for idx, block in enumerate(blocks)
        if content_mask[idx]
        or idx < content_indices[0]
        or (idx < content_indices[-1] and not _is_named_container(block.element))
    ]


def _is_named_container(element: Element) -> bool:
    return bool(element.names) and element.tag not in PROSE_TAGS | FIGURE_AND_TABLE_TAGS


def _is_template_block(block: TextBlock, node: Node) -> bool:
    """Check whether an article block is constant text, one of a few recurring phrases, or part of a link list."""
    tag, names = node.label
    if node.is_constant(block.text, min_pages=3):
        return True
    if node.link_chars > MAJORITY_THRESHOLD * node.chars and not tag.startswith("h"):
        return True
    return (
        names != "" or tag not in PROSE_TAGS
    ) and node.recurring_chars > MAJORITY_THRESHOLD * node.chars
