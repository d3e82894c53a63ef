array_to_string(list_transform(
    regexp_extract_all($1, '(?s)(?:[^[:space:][:punct:]]|'')+|.'),
    lambda word: upper(word[1]) || lower(word[2:])
), '')
