"""Column expressions for tokenization, input validation, ASCII folding and UTC time."""
