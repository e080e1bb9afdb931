"""Pure-Python reference CSV implementation that parses character by character."""


def split(record):
    """Parse a record into fields, or return ``None`` if it violates the quoting rules."""
    fields, state = [""], "start"
    for char in record:
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "literal":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed" or char in "\r\n":
            return None
        else:
            fields[-1] += char
            state = "literal"
    return None if state == "quoted" else fields


def written(values):
    """Serialize values as one CSV record with minimal quoting."""
    return ",".join(
        '"' + value.replace('"', '""') + '"' if set(value) & set(',"\r\n') else value
        for value in values
    )


def records(content):
    """Split file content into records, skipping blank records after the header."""
    raw_records, start, state = [], 0, "start"
    for index, char in enumerate(content):
        if index == 0 and char == "\ufeff":
            continue
        if state == "quoted":
            state = "closed" if char == '"' else state
        elif char == "\n":
            raw_records.append(content[start:index].removesuffix("\r"))
            start, state = index + 1, "start"
        elif char == '"' and state != "literal":
            state = "quoted"
        else:
            state = "start" if char == "," else "literal"
    raw_records += [content[start:]] if content[start:] else []
    return raw_records[:1] + [record for record in raw_records[1:] if record.strip(" ")]
