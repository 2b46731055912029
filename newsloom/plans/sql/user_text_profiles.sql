-- Each user's mean text vector.
-- uses: text_profiles
SELECT user_id, term AS bucket, weight FROM text_profiles WHERE weight > 0
