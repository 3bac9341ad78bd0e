-- The turns and the trained text of every conversation, and the length that the template gives it.
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, said) AS place
    FROM conversations
), marked AS (
    SELECT *, speaker IS NOT DISTINCT FROM lag(speaker) OVER (PARTITION BY conv_id ORDER BY place) AS continues,
        if(continues, said, speaker || chr(10) || said) AS written,
        len(regexp_extract_all(written, '<\\*(/?s>|\|(im_start|im_sep|im_end|newline|endoftext)\|>)|\[\\*/?INST\]'))
            AS n_escapes
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(if(speaker = 'assistant', length(said), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY place)) AS loss_sha256,
    sum(length(written) + n_escapes + length(if(continues, '<|im_sep|>', '<|im_start|><|im_end|>' || chr(10))))::BIGINT
        AS formatted_chars
FROM marked GROUP BY conv_id
