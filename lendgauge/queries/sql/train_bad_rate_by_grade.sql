-- uses: validation_by_grade
SELECT string_agg(grade || ':' || permille // 10 || '.' || permille % 10, ' ' ORDER BY grade) AS train_bad_rate_by_grade
FROM (SELECT grade, (2000 * n_bad + n) // (2 * n) AS permille FROM validation_by_grade WHERE split = 'train')
