-- The signed 32-bit MurmurHash3 (x86 variant, seed 42) of every token. Tokens are ASCII.
-- uses: article_tokens
WITH blocks AS (
    SELECT token, length(token) AS size, list_transform(range(1, length(token) + 2, 4), lambda i: (
        ascii(token[i]) + ascii(token[i + 1]) * 256 + ascii(token[i + 2]) * 65536 + ascii(token[i + 3]) * 16777216
    )::HUGEINT * 3432918353 % 4294967296) AS words
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM article_tokens)
), scrambled AS (
    SELECT token, size,
           list_transform(words, lambda k: ((k << 15) % 4294967296 + (k >> 17)) * 461845907 % 4294967296) AS words
    FROM blocks
), folded AS (
    SELECT token, xor(xor(list_reduce(
        list_prepend(42::HUGEINT, words[1:size // 4]),
        lambda h, k: (((xor(h, k) << 13) % 4294967296 + (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
    ), words[-1]), size::HUGEINT) AS h
    FROM scrambled
), mixed AS (
    SELECT token, xor(h, h >> 16) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2, xor(h2, h2 >> 16) AS h3
    FROM folded
)
SELECT token, (h3 - (h3 >> 31) * 4294967296)::BIGINT AS hash FROM mixed
