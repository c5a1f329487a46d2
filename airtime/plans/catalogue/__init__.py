"""The creative catalogue: encodings with their codes, accounts and advertisers."""
