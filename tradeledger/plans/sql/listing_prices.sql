WITH found AS (
    SELECT page_id, fetched_at, [
        regexp_extract_all(html, '(?s)<a [^>]*\bclass="d-none d-lg-flex font-bold align-items-center '
            || 'justify-content-between"[^>]*>(.*?)</a>', 1),
        regexp_extract_all(html,
            '(?s)<span [^>]*\bclass="d-none d-lg-inline font-normal text-3xs ml-2"[^>]*>(.*?)</span>', 1),
        regexp_extract_all(html, '(?s)<td [^>]*\bclass="td-price price text-right"[^>]*>(.*?)</td>', 1)
    ] AS lists
    FROM listing_pages
), placed AS (
    SELECT *, generate_subscripts(lists[1], 1)::INT AS row_no
    FROM found
    WHERE len(lists[1]) = len(lists[2]) AND len(lists[2]) = len(lists[3])
), cleaned AS (
    -- Only the five commonest character references are decoded here.
    SELECT page_id, row_no, fetched_at, list_transform(lists, lambda cells:
        regexp_replace(cells[row_no], '<[^>]*>|\n', '', 'g').replace('&nbsp;', chr(160)).replace('&lt;', '<')
            .replace('&gt;', '>').replace('&#39;', '''').replace('&amp;', '&')) AS texts,
        replace(regexp_replace(texts[3], '[$ \x{a0}\x{202f}]', '', 'g'), ',', '.') AS digits
    FROM placed
)
SELECT page_id, row_no, fetched_at, texts[1] AS name, texts[2] AS symbol,
    CASE WHEN regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(digits AS DOUBLE) END AS usd_price
FROM cleaned
