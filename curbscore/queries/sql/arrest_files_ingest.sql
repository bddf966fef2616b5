SELECT * FROM filed_arrests
