"""Daily marts: turnover and closing balance per account, in the account currency and in roubles."""
