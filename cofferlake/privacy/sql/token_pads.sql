-- The two HMAC pads of a key of at most 64 bytes.
SELECT unhex(string_agg(printf('%02x', xor(b, 54)), '' ORDER BY i)) AS inner_pad,
       unhex(string_agg(printf('%02x', xor(b, 92)), '' ORDER BY i)) AS outer_pad
FROM (SELECT i, ('0x' || substr(rpad(hex(:token_key), 128, '0'), 2 * i + 1, 2))::INT AS b FROM range(64) r(i))
