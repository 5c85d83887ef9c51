"""Layout-aware extraction of the visible text of web pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from quillprint.llm.batches import set_default_arrow_batch_size
from quillprint.llm.documents import unpack_struct, temp_column_name
from quillprint.llm.html_layout import Layout, render
from quillprint.llm.html_tree import parse


def render_pages(
    pages: DataFrame, html_col: str = "html", layout: Layout = Layout()
) -> DataFrame:
    """Add each page's ``title`` and visible ``text``, laid out as in a browser.

    Block elements get their own lines, paragraphs are separated by a blank line, list items are
    indented and bulleted or numbered, and table cells are aligned in columns. Scripts, comments,
    and elements hidden by their tag, an attribute, an inline style or an embedded stylesheet are
    omitted; external stylesheets are not fetched. Navigation and footers are visible, so they are
    kept. No shuffle is required.

    A null or empty page yields a null title and an empty text. Truncated, malformed, very long or
    deeply nested markup yields whatever text it contains, and invalid UTF-8 is replaced with
    U+FFFD. Duplicate rows are preserved. Other columns pass through unless an output column has the
    same name. Empty input produces empty output.
    """

    @arrow_udf("title string, text string")
    def extract_text(html_docs: pa.Array) -> pa.Array:
        parsed_pages = (parse(html.as_py() or "") for html in html_docs)
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array(
            [(title, render(root, layout)) for title, root in parsed_pages], result_type
        )

    set_default_arrow_batch_size(pages.sparkSession)
    # Mark as nondeterministic so a filter on the result does not make the optimiser run the UDF twice.
    rendered = extract_text.asNondeterministic()(
        make_valid_utf8(col(html_col).cast("string"))
    )
    struct_col = temp_column_name()
    return unpack_struct(
        pages.withColumn(struct_col, rendered), struct_col, ["title", "text"]
    )
