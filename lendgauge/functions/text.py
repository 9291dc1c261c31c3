"""SQL expressions that mask free text or normalize it for comparison."""


def normalize_text(value: str) -> str:
    """Lowercase the text, collapse whitespace and trim it. Accents are preserved."""
    return rf"lower(trim(regexp_replace({value}, r'\s+', ' ')))"


def to_upper_alphanumeric(value: str) -> str:
    """Remove everything except ASCII letters and digits, and uppercase the result."""
    return f"upper(regexp_replace({value}, '[^A-Za-z0-9]', ''))"


def mask_text(value: str, n_visible: int) -> str:
    """Mask all but the last `n_visible` characters with `*`. Values no longer than `n_visible` are fully masked."""
    suffix_length = f"if(length({value}) > {n_visible}, {n_visible}, 0)"
    return f"concat(repeat('*', length({value}) - {suffix_length}), right({value}, {suffix_length}))"
