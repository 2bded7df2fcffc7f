SELECT unnest(['new', 'unscored', 'old_low', 'old_high_dormant', 'old_high_fading', 'old_high_active']) AS segment
